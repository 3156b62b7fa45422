"""Parameter binding for stored SQL queries."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parameterized_query(
    spark: SparkSession,
    query: str,
    params: Mapping[str, Any] | Sequence[Any],
    **tables: DataFrame,
) -> DataFrame:
    """Run a SQL query, binding `params` to `:name` or `?` markers and `tables` to `{name}` placeholders.

    Parameters are bound as literals after parsing, which prevents SQL injection. A list is bound as
    an array, except in `IN (:name)`, where it expands to one marker per element to allow predicate
    pushdown. A naive datetime is bound as TIMESTAMP_NTZ.
    """
    if not isinstance(params, Mapping):
        return spark.sql(query, [_literal(value) for value in params], **tables)
    bindings = dict(params)
    for name, value in params.items():
        if isinstance(value, (list, tuple)):
            expanded = {
                f"{name}__{index}": element
                for index, element in enumerate(value or [None])
            }
            query = query.replace(
                f"IN (:{name})",
                f"IN ({', '.join(f':{marker}' for marker in expanded)})",
            )
            bindings |= expanded
    return spark.sql(
        query, {name: _literal(value) for name, value in bindings.items()}, **tables
    )


def _literal(value: Any) -> Column:
    if isinstance(value, (list, tuple)):
        return F.array(*map(_literal, value))
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return F.lit(value)
