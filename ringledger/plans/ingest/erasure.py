"""Apply callers' data erasure requests to every table, with a receipt for each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import has_text, normalise_phone
from ringledger.operators.relational import count_by, filter_not_null, union_tables
from ringledger.operators.skew import lookup_join
from ringledger.sources.tables import Source, table_path
from ringledger.storage.files import Location, literal_path
from ringledger.storage.workspace import materialize

PHONE_COLUMNS = {
    "calls": "phonenumber",
    "call_feed": "phonenumber",
    "crm_tickets": "phone1",
    "phone_history": "t1",
}

# The receipt column for each table. The last two tables are matched on the callers' account codes.
RECEIPT_COLUMNS = {
    "calls": "call_rows",
    "call_feed": "feed_rows",
    "crm_tickets": "ticket_rows",
    "phone_history": "history_rows",
    "recordings": "recording_rows",
    "merchant_history": "merchant_rows",
}


def erase_callers(source: Source, requests: DataFrame, folder: str) -> DataFrame:
    """Write the six tables, excluding callers whose normalised `phonenumber` appears in `requests`.

    Also writes `erased_audio` (paths of the recordings to delete) and `receipt` (erased row counts per
    request and table), and returns the receipt. The source is not modified. The folder is published
    atomically, so an interrupted run is safe to retry. If the folder already exists for the same
    requests, its receipt is returned.
    """
    target = Location(requests.sparkSession, folder)
    normalised = requests.select(
        normalise_phone(F.col("phonenumber")).alias("normal_form")
    )
    requested_phones = materialize(
        filter_not_null(normalised, "normal_form").distinct()
    )
    if not target.exists():
        with target.parent.staging() as staging:
            for name, df in _build_erasure_outputs(source, requested_phones).items():
                df.write.parquet(table_path(f"{staging}/erased", name))
            (staging / "erased").move_to(target)
    receipt = requests.sparkSession.read.parquet(
        literal_path(table_path(folder, "receipt"))
    )
    if (
        not union_tables([requested_phones, receipt], ["normal_form"])
        .groupBy("normal_form")
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        raise FileExistsError(f"{target} holds the erasure of other requests")
    return receipt


def _build_erasure_outputs(
    source: Source, requested_phones: DataFrame
) -> dict[str, DataFrame]:
    tables = {role: source.table(role) for role in RECEIPT_COLUMNS}
    outputs, phone_match_counts = {}, []
    for role, phone_column in PHONE_COLUMNS.items():
        df = tables[role].withColumn(
            "normal_form", normalise_phone(F.col(phone_column))
        )
        outputs[role] = lookup_join(
            df, requested_phones, ["normal_form"], "anti"
        ).select(*tables[role].columns)
        account_code = (
            F.nullif("accountcode", F.lit(""))
            if "accountcode" in df.columns
            else F.lit(None)
        )
        group_keys = [
            "normal_form",
            F.lit(role).alias("role"),
            account_code.alias("accountcode"),
        ]
        phone_match_counts.append(
            count_by(
                lookup_join(df, requested_phones, ["normal_form"], "semi"),
                group_keys,
                "rows",
            )
        )
    counts_by_phone = materialize(
        union_tables(phone_match_counts, phone_match_counts[0].columns)
    )

    phone_accounts = (
        filter_not_null(counts_by_phone, "accountcode")
        .select("normal_form", "accountcode")
        .distinct()
    )
    accounts = materialize(phone_accounts.select("accountcode").distinct())
    erased_counts = [counts_by_phone]
    for role in ("recordings", "merchant_history"):
        outputs[role] = lookup_join(
            tables[role], accounts, ["accountcode"], "anti"
        ).select(*tables[role].columns)
        matched = lookup_join(tables[role], accounts, ["accountcode"], "semi")
        counts_by_account = count_by(
            matched, ["accountcode", F.lit(role).alias("role")], "rows"
        )
        erased_counts.append(
            lookup_join(
                phone_accounts,
                counts_by_account,
                ["accountcode"],
                "inner",
                keys_from=counts_by_phone,
            )
        )
        if role == "recordings":
            outputs["erased_audio"] = (
                matched.filter(has_text("recfilename")).select("recfilename").distinct()
            )

    totals = [
        F.expr(f"sum(if(role = '{role}', rows, 0)) AS {name}")
        for role, name in RECEIPT_COLUMNS.items()
    ]
    all_counts = union_tables(
        erased_counts, ["normal_form", "role", "rows"]
    ).unionByName(requested_phones, allowMissingColumns=True)
    return {**outputs, "receipt": all_counts.groupBy("normal_form").agg(*totals)}
