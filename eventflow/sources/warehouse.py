"""The warehouse side: namespace, target table and batch appends.

The target is a catalog table (``namespace.table``) of the warehouse schema. Provisioning is
idempotent and never touches an existing table's schema or rows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.schemas import WAREHOUSE_SCHEMA, ddl


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the warehouse namespace if it is absent."""
    loc = f" LOCATION {_sql_text(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{loc}")


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType = WAREHOUSE_SCHEMA,
    location: str | None = None,
    using: str = "parquet",
) -> bool:
    """Create ``table`` with ``schema`` if it is absent; an existing table is left untouched.

    Returns True when the table was created by this call.
    """
    if spark.catalog.tableExists(table):
        return False
    loc = f" LOCATION {_sql_text(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({ddl(schema)}) USING {using}{loc}")
    return True


def ensure_warehouse(
    spark: SparkSession,
    table: str,
    schema: T.StructType = WAREHOUSE_SCHEMA,
    location: str | None = None,
) -> None:
    """Namespace, then table: both created only if absent."""
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    if namespace:
        ensure_namespace(spark, namespace, location)
    ensure_table(spark, table, schema)


def append_rows(rows: DataFrame, table: str) -> int:
    """Append rows to ``table``, matching columns by name; returns the number appended.

    The count is observed while the rows are written, so the data is read once.
    """
    ready, observation = counted(rows.select(*rows.sparkSession.table(table).columns))
    ready.write.mode("append").insertInto(table)
    return int(observation.get["rows"])


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """``rows``, and where to read their number (``rows``) once they have been written."""
    observation = Observation()
    return rows.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def file_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a table kept as Parquet files without partitions; None for any other."""
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()}
    plain = facts.get("Provider", "").lower() == "parquet" and "# Partition Information" not in facts
    return facts["Location"].rstrip("/") if plain and "Location" in facts else None


def replace_rows(rows: DataFrame, table: str) -> str:
    """Put ``rows`` in the place of all rows of a table kept as plain files. They are written to
    a new folder, to which the table then points, so readers see the old rows or the new.
    Returns that folder; the old one stays."""
    spark, home = rows.sparkSession, file_location(rows.sparkSession, table)
    if home is None:
        raise ValueError(f"{table} isn't kept as plain Parquet files")
    version = f"{home.partition('/rows-')[0]}/rows-{uuid4().hex}"
    rows.select(*spark.table(table).columns).write.parquet(version)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION {_sql_text(version)}")
    spark.catalog.refreshTable(table)
    return version


def table_properties(spark: SparkSession, table: str, prefix: str = "") -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()
    return {r["key"]: r["value"] for r in rows if r["key"].startswith(prefix)}


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(table)} SET TBLPROPERTIES ({_sql_text(key)} = {_sql_text(value)})")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's current rows. The file listing is refreshed first: appends made by a
    stream's micro-batches run in the stream's own session, and this session's cached listing
    would not see their files."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
