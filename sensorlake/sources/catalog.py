"""Register stored tables in the catalog, so that analysts and jobs can query them by name instead of path."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sensorlake.schemas import HOT_VIEW
from sensorlake.session import configured, get_shared_dir
from sensorlake.settings import SettingsError
from sensorlake.sources import datasets
from sensorlake.sources.storage import Storage

# If a payload has duplicate JSON keys, the last value wins, as in the typed columns. Views capture this setting.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_PATH_PROPERTY = "sensorlake.path"
_CATALOG_NAMES = {"stored_telemetry": HOT_VIEW}


def quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {quoted(Storage(spark, path).qualified(path))}"


def parquet_table_ref(spark: SparkSession, path: str) -> str:
    return f"parquet.`{Storage(spark, path).qualified(path).replace('`', '``')}`"


def qualify_name(spark: SparkSession, name: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise SettingsError(f"{name!r} is not a name of the form database.table")
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def get_table_path(spark: SparkSession, name: str) -> str | None:
    """Return the path of the table published as ``name``: empty if sensorlake didn't publish it, None if missing."""
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _PATH_PROPERTY, ""
    )


def build_view_statements(
    name: str, path: str, query: str, setup_statements: Sequence[str]
) -> list[str]:
    """Build the SQL that defines view ``name`` as ``query``. Unlike replacing a view, altering it has no downtime."""
    database = name.partition(".")[0]
    return [
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(path.rpartition('/')[0] + f'/{database}.db')}",
        *setup_statements,
        f"CREATE VIEW IF NOT EXISTS {name} TBLPROPERTIES ('{_PATH_PROPERTY}' = {quoted(path)}) AS {query}",
        f"ALTER VIEW {name} AS {query}",
    ]


def run_statements(spark: SparkSession, statements: Sequence[str]) -> None:
    """Run the statements in a new session, so that the caller's session does not cache file listings."""
    with configured(session := spark.newSession(), {}, ALLOW_DUPLICATE_KEYS_CONF):
        for statement in statements:
            session.sql(statement)


def create_table_if_missing(
    spark: SparkSession,
    name: str,
    schema: StructType,
    table_format: str = "parquet",
    path: str | None = None,
) -> None:
    """Create table ``name`` if it does not exist: an external table if ``path`` is given, otherwise an empty one."""
    if not table_format.isidentifier():
        raise SettingsError(f"{table_format!r} is not the name of a table format")
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING {table_format}"
    spark.sql(
        f"{statement} {location_clause(spark, path)}" if path else statement,
        {"name": name},
    )


def register_dataset(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a table from ``data_dir`` in a database specific to that directory, and return its qualified name."""
    qualified_dir = Storage(spark, data_dir).qualified(data_dir)
    database = f"sensorlake_{hashlib.sha256(qualified_dir.encode()).hexdigest()[:12]}"
    db_location = location_clause(spark, f"{get_shared_dir(spark)}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {db_location}")
    name = f"{database}.{_CATALOG_NAMES.get(table, table)}"
    create_table_if_missing(
        spark,
        name,
        datasets.SCHEMAS[table],
        path=datasets.dataset_path(qualified_dir, table),
    )
    spark.catalog.refreshTable(name)
    return name
