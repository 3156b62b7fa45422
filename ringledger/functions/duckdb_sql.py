"""DuckDB SQL versions of the field formats, for the reference queries that independently verify each job's output.

Each function takes an SQL expression and returns another.
"""


def format_hms_sql(seconds: str) -> str:
    """Format seconds as `HH:MM:SS`. Hours are floored and do not wrap at 24."""
    remainder = _positive_mod_sql(seconds, 3600)
    return f"printf('%02d:%02d:%02d', (({seconds}::HUGEINT - {remainder}) // 3600)::BIGINT, {remainder} // 60, {remainder} % 60)"


def format_elapsed_sql(seconds: str) -> str:
    """Format seconds as `[D day[s], ]H:MM:SS`, or `00:00:00` for null."""
    remainder = _positive_mod_sql(seconds, 86400)
    days = f"(({seconds}::HUGEINT - {remainder}) // 86400)"
    prefix = f"CASE abs({days}) WHEN 0 THEN '' WHEN 1 THEN {days} || ' day, ' ELSE {days} || ' days, ' END"
    return f"ifnull({prefix} || printf('%d:%02d:%02d', {remainder} // 3600, {remainder} // 60 % 60, {remainder} % 60), '00:00:00')"


def parse_seconds_sql(text: str) -> str:
    """Parse a decimal string and truncate it to whole seconds. Invalid input returns null."""
    trimmed = trim_ascii_sql(text)
    is_valid = rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST(trunc(TRY_CAST({trimmed} AS DOUBLE)) AS BIGINT) END)"


def parse_timestamp_sql(text: str) -> str:
    """Strictly parse a timestamp string. Invalid input returns null."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST({text} AS TIMESTAMP) END)"


def trim_ascii_sql(text: str) -> str:
    """Trim leading and trailing ASCII whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def strip_unicode_sql(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x{85}]"
    return (
        f"regexp_replace(ifnull({text}, ''), '^{whitespace}+|{whitespace}+$', '', 'g')"
    )


def clean_identifier_sql(text: str) -> str:
    """Trim an ID and replace it with an empty string if it consists solely of ten or more digits."""
    return rf"regexp_replace({strip_unicode_sql(text)}, '^\p{{Nd}}{{10,}}$', '')"


def file_name(path: str) -> str:
    """Return the last path component, or an empty string for null."""
    return f"ifnull(string_split({path}, '/')[-1], '')"


def format_timestamp_seconds_sql(timestamp: str) -> str:
    """Format a timestamp without fractional seconds."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def format_timestamp_micros_sql(timestamp: str) -> str:
    """Format a timestamp with six fractional digits, omitting them if all are zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def quote_csv_field_sql(text: str) -> str:
    """Quote and escape a CSV field if needed. Null becomes an empty string."""
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({text}, '[,"\r\n]'), {quoted}, ifnull({text}, ''))"""


def _positive_mod_sql(dividend: str, divisor: int) -> str:
    return f"(({dividend} % {divisor} + {divisor}) % {divisor})"
