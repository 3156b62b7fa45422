"""TOML source configuration, which keeps connection details and passwords out of code and command lines.

Each section defines a source: Parquet if it has a `folder`, JDBC if it has a `url`. See the README
for an example.
"""

import os
import tomllib
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from ringledger.sources.jdbc import CONNECTIONS, JdbcSource, SplitTable
from ringledger.sources.tables import ParquetSource, Source

DEFAULT_SECTION = "default"


def load_source(spark: SparkSession, path: str, name: str = DEFAULT_SECTION) -> Source:
    """Build the source configured in section `name`, falling back to the default section."""
    section = _load_sections(path).get(resolve_section(path, name))
    if section is None or ("folder" in section) == ("url" in section):
        raise ValueError(
            f"{path} needs a [{name}] or [{DEFAULT_SECTION}] section with either a folder or a url"
        )
    types = {
        column: DataType.fromDDL(ddl)
        for column, ddl in section.get("types", {}).items()
    }
    tables = {
        table_name: _place(entry)
        for table_name, entry in section.get("tables", {}).items()
    }
    zone = section.get("zone")
    if "folder" in section:
        day_column = section.get("day_column")
        return ParquetSource(
            spark,
            section["folder"],
            tables,
            types,
            verify=True,
            day_column=day_column,
            zone=zone,
        )

    properties = {
        key: str(value) for key, value in section.get("properties", {}).items()
    }
    if "password_variable" in section:
        properties["password"] = os.environ[section["password_variable"]]
    return JdbcSource(
        spark,
        section["url"],
        properties,
        tables,
        types,
        section.get("connections", CONNECTIONS),
        zone,
    )


def resolve_section(path: str, name: str) -> str:
    """Return `name` if the config file has that section, otherwise the default section name."""
    return name if name in _load_sections(path) else DEFAULT_SECTION


def _load_sections(path: str) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _place(entry: Any) -> Any:
    if isinstance(entry, list):
        return [_place(item) for item in entry]
    return SplitTable(**entry) if isinstance(entry, dict) else entry
