"""Column expressions for identifiers, paths and other strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An all-digit ID of at least this length is a phone number or a switch serial number, not a ticket ID.
LONG_NUMBER_DIGITS = 10

# Digits in a phone number without its trunk or country prefix.
PHONE_DIGITS = 10

# Unicode whitespace and the four information separators; the ideographic space has the highest code point.
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def has_text(value: Column | str) -> Column:
    """Check whether a value is neither null nor empty. The result is never null."""
    column = F.col(value) if isinstance(value, str) else value
    return column.isNotNull() & (column != "")


def blank_if_missing(value: Column, blank_zero: bool = False) -> Column:
    """Cast to string, mapping null to an empty string. `blank_zero` also blanks numeric zero, but not the string `0`."""
    text = value.cast("string")
    if blank_zero:
        is_zero = (F.typeof(value) != "string") & (text.try_cast("double") == 0)
        text = F.when(is_zero, "").otherwise(text)
    return F.coalesce(text, F.lit(""))


def first_non_null(*values: Column) -> Column:
    """Return the first non-null value as a string. Empty strings count as values, and input types may differ."""
    return F.coalesce(*(value.cast("string") for value in values))


def coalesce_ticket_id(ticket_id: Column, call_id: Column) -> Column:
    """Return the CRM ticket ID, even if empty, falling back to the call ID when it is null."""
    return first_non_null(ticket_id, call_id)


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def is_long_number(text: Column, min_digits: int = LONG_NUMBER_DIGITS) -> Column:
    """Check whether a string consists solely of `min_digits` or more Unicode decimal digits."""
    return text.rlike(rf"\A\p{{Nd}}{{{min_digits},}}+\z")


def blank_long_numeric(text: Column, min_digits: int = LONG_NUMBER_DIGITS) -> Column:
    """Blank out strings that consist solely of `min_digits` or more ASCII digits; other values pass through."""
    return F.when(text.rlike(rf"\A[0-9]{{{min_digits},}}+\z"), "").otherwise(text)


def clean_identifier(value: Column, min_digits: int = LONG_NUMBER_DIGITS) -> Column:
    """Trim an ID and blank it out if null or a long number. Covers every case that `blank_long_numeric` does."""
    stripped = strip_space(blank_if_missing(value))
    return F.when(is_long_number(stripped, min_digits), "").otherwise(stripped)


def base_name(path: Column) -> Column:
    """Return the substring after the last `/`, or an empty string for null. Backslashes are not separators."""
    return F.substring_index(blank_if_missing(path), "/", -1)


def normalise_phone(phone: Column) -> Column:
    """Return the last ten ASCII digits of a phone number, or null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(
        F.length(digits) >= PHONE_DIGITS,
        F.substring(digits, -PHONE_DIGITS, PHONE_DIGITS),
    )


def format_csv_record(columns: Sequence[str]) -> Column:
    """Concatenate non-null string columns into a CSV record, quoting only fields containing a comma, quote, CR or LF."""
    # Also quote an empty field in a single-column record, since CSV readers skip blank lines.
    fields = [
        _quote_csv_field_sql(quoted_name(name), quote_empty=len(columns) == 1)
        for name in columns
    ]
    return F.expr(f"concat_ws(',', {', '.join(fields)})")


def quoted_name(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def _quote_csv_field_sql(field: str, quote_empty: bool) -> str:
    conditions = [f"contains({field}, chr({ord(char)}))" for char in ',"\r\n']
    if quote_empty:
        conditions.append(f"{field} = ''")
    return f"""if({" OR ".join(conditions)}, '"' || replace({field}, '"', '""') || '"', {field})"""
