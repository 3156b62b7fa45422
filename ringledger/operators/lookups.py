"""Enrich calls with names, dispositions, tickets and phone history.

Every lookup keeps unmatched calls. The `lookup_*` joins on ids return one row per match, as the
manifests do; reports pass their lookup table through `deduplicate_lookup` first. `keys_from` is the
DataFrame used for hot key detection, as in `lookup_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import SUCCESS
from ringledger.operators.copies import COPIES_PER_SHARD, explode_copies, split_copies
from ringledger.operators.matching import flag_matches
from ringledger.operators.relational import distinct_on, filter_not_null, sum_columns
from ringledger.operators.skew import (
    fits_broadcast,
    detect_hot_keys,
    bloom_prefilter,
    lookup_join,
)
from ringledger.storage.workspace import materialize

_PHONE_JOIN_KEY = ["phonenumber"]


def lookup_agent(
    calls: DataFrame, agents: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `agent_name`."""
    agent_lookup = agents.selectExpr("id AS agentid", "name AS agent_name")
    return lookup_join(calls, agent_lookup, ["agentid"], keys_from=keys_from)


def lookup_campaign(
    calls: DataFrame, campaigns: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `campaign_name`."""
    campaign_lookup = campaigns.selectExpr("id AS campid", "name AS campaign_name")
    return lookup_join(calls, campaign_lookup, ["campid"], keys_from=keys_from)


def lookup_disposition(
    calls: DataFrame, dispositions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `disposition_type` and `disposition_name`."""
    disposition_lookup = dispositions.selectExpr(
        "id AS dispoid", "type AS disposition_type", "name AS disposition_name"
    )
    return lookup_join(calls, disposition_lookup, ["dispoid"], keys_from=keys_from)


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep the smallest row per id of agents, campaigns or dispositions, to prevent join fan-out."""
    return distinct_on(lookup, ["id"])


def lookup_ticket(
    calls: DataFrame, crm_tickets: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `ticketid`, the lexicographically smallest CRM ticket id for the phone number. Never duplicates calls."""
    return lookup_join(
        calls,
        distinct_on(_select_phone_tickets(crm_tickets), _PHONE_JOIN_KEY),
        _PHONE_JOIN_KEY,
        keys_from=keys_from,
    )


def count_history_by_phone(phone_history: DataFrame) -> DataFrame:
    """Return one row per `phonenumber` in the phone history, with its row count as `history_rows`."""
    return (
        _select_history_phones(phone_history)
        .groupBy("phonenumber")
        .agg(*sum_columns("history_rows"))
    )


def count_history_matches(
    calls: DataFrame,
    phone_history: DataFrame,
    keys_from: DataFrame | None = None,
    crm_tickets: DataFrame | None = None,
) -> DataFrame:
    """Add `t1` and `copies`, counting one copy per history row with the call's phone, chunked by `split_copies`.

    `phone_history` may be pre-aggregated by `count_history_by_phone`. If `crm_tickets` is given, the same join
    also performs `lookup_ticket`, saving a shuffle of the calls. Both tables are undated and outgrow any single
    day's calls, so unless they can be broadcast they are prefiltered on read to the phones in `keys_from`.
    """
    phone_records = _select_history_phones(phone_history)
    agg_exprs = sum_columns("history_rows")
    if crm_tickets is not None:
        phone_records = phone_records.unionByName(
            _select_phone_tickets(crm_tickets), allowMissingColumns=True
        )
        agg_exprs.append(F.min("ticketid").alias("ticketid"))
    if fits_broadcast(phone_records):
        phone_lookup = phone_records.groupBy("phonenumber").agg(*agg_exprs)
        has_hot_key = detect_hot_keys(phone_records, _PHONE_JOIN_KEY) is not None
    else:
        prefiltered = (
            phone_records
            if keys_from is None
            else bloom_prefilter(phone_records, keys_from, _PHONE_JOIN_KEY)
        )
        phone_lookup = materialize(prefiltered.groupBy("phonenumber").agg(*agg_exprs))
        has_hot_key = not phone_lookup.filter(
            F.col("history_rows") > COPIES_PER_SHARD
        ).isEmpty()
    joined = lookup_join(calls, phone_lookup, _PHONE_JOIN_KEY, keys_from=keys_from)
    with_copies = joined.selectExpr(
        "*",
        "if(history_rows > 0, phonenumber, NULL) AS t1",
        "nvl(history_rows, 1) AS copies",
    )
    return split_copies(with_copies.drop("history_rows"), spread=has_hot_key)


def match_phone_history(calls: DataFrame, phone_history: DataFrame) -> DataFrame:
    """Add `t1`, repeating each call once per history row with the same phone number."""
    return explode_copies(count_history_matches(calls, phone_history))


def flag_success(
    calls: DataFrame, dispositions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `succeeded`, which is true if any disposition with the call's `dispoid` is a success."""
    success_ids = dispositions.filter(F.col("type") == SUCCESS).selectExpr(
        "id AS dispoid"
    )
    return flag_matches(calls, success_ids, ["dispoid"], "succeeded", keys_from)


def _select_history_phones(phone_history: DataFrame) -> DataFrame:
    if "history_rows" in phone_history.columns:
        return phone_history
    return filter_not_null(phone_history, "t1").selectExpr(
        "t1 AS phonenumber", "1L AS history_rows"
    )


def _select_phone_tickets(crm_tickets: DataFrame) -> DataFrame:
    return filter_not_null(crm_tickets, "phone1").selectExpr(
        "phone1 AS phonenumber", "string(ticketid) AS ticketid"
    )
