"""The operational event table: insert-only, with an identity ``insert_seq``.

``OperationalTable`` keeps the table as a Parquet directory and assigns the identity itself;
``JdbcOperationalTable`` drives a database table over JDBC, where the database assigns it.
Both offer the same calls: reset, append, batch read, cursor capture and (for the Parquet
table) a checkpointed stream of inserted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA, SEQ_COLUMN, SOURCE_SCHEMA
from eventflow.workspace import path_exists


# File streams over insert-only data keep every file in view, whatever its age.
FILE_STREAM_MAX_AGE = "36500d"


def _with_seq_bounds(rows: DataFrame, low: int | None, high: int | None) -> DataFrame:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(SEQ_COLUMN) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(SEQ_COLUMN) <= F.lit(high))
    return rows.where(cond)


class OperationalTable:
    """An insert-only event table kept as a Parquet directory at ``path``, which may be a
    pattern for a table that is only read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _reader(self, reader):
        return reader.schema(SOURCE_SCHEMA)

    # -- schema and lifecycle ------------------------------------------------------------
    def reset(self) -> None:
        """Drop every row and recreate the table empty with its fixed schema; the next insert
        starts the identity afresh. Destructive, so it is never part of a load or a stream."""
        empty = self.spark.createDataFrame([], SOURCE_SCHEMA)
        empty.write.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        """All rows, as a batch frame."""
        return self._reader(self.spark.read).parquet(self.path)

    @property
    def _identity_path(self) -> str:
        # A folder whose name starts with "_" is skipped by every reader of the table.
        return f"{self.path}/_identity"

    def _identity_hint(self) -> int | None:
        """The largest identity recorded by the last append through this class, if any."""
        if path_exists(self.spark, self._identity_path) is False:
            return None
        try:
            row = self.spark.read.parquet(self._identity_path).first()
        except AnalysisException:
            return None
        return None if row is None else row["high"]

    def max_seq(self, above: int | None = None) -> int | None:
        """The largest ``insert_seq`` (only rows above ``above`` if given), or None.

        Identities grow with insertion, so only rows at or above the high-water mark recorded
        by the last append can hold the maximum, and Parquet row-group statistics skip every
        older row group: the cost follows the newest data, not the table size. A stale mark
        only widens the scan; a mark ahead of the rows (the table was changed by other means)
        falls back to a plain scan.
        """
        floor = None if above is None else above + 1
        hint = self._identity_hint()
        if hint is not None and (floor is None or hint > floor):
            latest = self._max_from(hint)
            if latest is not None:
                return latest
        return self._max_from(floor)

    def _max_from(self, floor: int | None) -> int | None:
        rows = self.read()
        if floor is not None:
            rows = rows.where(F.col(SEQ_COLUMN) >= F.lit(floor))
        return rows.agg(F.max(SEQ_COLUMN).alias("m")).first()["m"]

    # -- inserts --------------------------------------------------------------------------
    def append(self, rows: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Insert ``rows`` (event columns matched by name, a missing one null); returns the
        number inserted. Duplicates are kept; an error stops the load.

        Each row gets an ``insert_seq`` above every existing one, increasing in ``order_by``
        order. Ordering is a range-partitioned sort, so one large input file is split across
        tasks rather than landing in one.
        """
        base = (self.max_seq() or 0) + 1
        cols = [
            (F.col(c) if c in rows.columns else F.lit(None)).cast(EVENT_SCHEMA[c].dataType).alias(c)
            for c in EVENT_COLUMNS
        ]
        ordered = rows.orderBy(*order_by) if order_by else rows
        with_seq = ordered.select(
            (F.lit(base) + F.monotonically_increasing_id()).alias(SEQ_COLUMN), *cols
        )
        observation = Observation()
        with_seq.observe(
            observation, F.count(F.lit(1)).alias("rows"), F.max(SEQ_COLUMN).alias("high")
        ).write.mode("append").parquet(self.path)
        metrics = observation.get
        if metrics["high"] is not None:
            mark = T.StructType([T.StructField("high", T.LongType(), False)])
            self.spark.createDataFrame([(int(metrics["high"]),)], mark).write.mode("overwrite").parquet(
                self._identity_path
            )
        return int(metrics["rows"])

    # -- capture --------------------------------------------------------------------------
    def capture_since(self, low: int | None) -> tuple[DataFrame, int | None]:
        """Rows inserted after cursor ``low`` (None: from the beginning) and the new cursor.

        The new cursor ``high`` is the largest ``insert_seq``, or ``low`` when nothing is above
        it. The returned rows are bounded ``low < insert_seq <= high`` in the scan itself, so a
        row inserted after ``high`` was read waits for the next capture.
        """
        latest = self.max_seq(above=low)
        high = low if latest is None else latest
        if high is None:
            return self.read().where(F.lit(False)), None
        return _with_seq_bounds(self.read(), low, high), high

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Inserted rows as a stream: every row present at the first run, then each new one.
        Rows are delivered once per checkpoint."""
        # Every file of an insert-only table is an insert, however old. By default the file
        # source skips a file whose modification time is more than 7 days older than the
        # newest file it has seen (one copied in with its original time, say).
        reader = self._reader(self.spark.readStream).option("maxFileAge", FILE_STREAM_MAX_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path)


class JdbcOperationalTable:
    """The same table in a database reached over JDBC (for example PostgreSQL).

    The database owns the identity, so appends send the seven event columns only, in
    ``batchsize`` batches from ``num_partitions`` connections. Capture reads are split on
    ``insert_seq`` and the cursor bounds are pushed into the database query.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: dict[str, str] | None = None,
        num_partitions: int = 8,
        batch_size: int = 10000,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def options(self, **extra: str) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, **self.properties}
        opts.update({k: str(v) for k, v in extra.items()})
        return opts

    def reset(self) -> None:
        """Drop the table, if there is one, and create it empty; its identity starts afresh.
        Destructive, so it is never part of a load or a stream."""
        self._execute(self.reset_statements())

    def reset_statements(self) -> list[str]:
        """Standard SQL, with the text type of PostgreSQL."""
        types = {"string": "text", "int": "integer", "timestamp_ntz": "timestamp"}
        columns = [f"{SEQ_COLUMN} bigint GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"]
        columns += [f"{f.name} {types[f.dataType.simpleString()]}" for f in EVENT_SCHEMA]
        return [f"DROP TABLE IF EXISTS {self.table}", f"CREATE TABLE {self.table} ({', '.join(columns)})"]

    def _execute(self, statements: Sequence[str]) -> None:
        """Run the statements in one transaction, over a connection of Spark's driver."""
        java = self.spark.sparkContext._jvm.java
        if "driver" in self.properties:
            java.lang.Class.forName(self.properties["driver"], True, java.lang.Thread.currentThread().getContextClassLoader())
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, str(value))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for text in statements:
                statement.executeUpdate(text)
            connection.commit()
        finally:
            connection.close()

    def _load(self, **extra: str) -> DataFrame:
        """The table read over JDBC with these extra options."""
        return self.spark.read.format("jdbc").options(**self.options(**extra)).load()

    def read(self) -> DataFrame:
        return self._load(preferTimestampNTZ="true")

    def max_seq(self, above: int | None = None) -> int | None:
        """The largest ``insert_seq`` (above ``above`` if given), computed by the database."""
        rows = self._load(pushDownAggregate="true")
        if above is not None:
            rows = rows.where(F.col(SEQ_COLUMN) > F.lit(above))
        return rows.agg(F.max(SEQ_COLUMN).alias("m")).first()["m"]

    def append(self, rows: DataFrame, order_by: Sequence[str] = ()) -> int:
        cols = [
            (F.col(c) if c in rows.columns else F.lit(None)).cast(EVENT_SCHEMA[c].dataType).alias(c)
            for c in EVENT_COLUMNS
        ]
        ordered = rows.orderBy(*order_by) if order_by else rows
        observation = Observation()
        (
            ordered.select(*cols)
            .observe(observation, F.count(F.lit(1)).alias("rows"))
            .write.format("jdbc")
            .options(**self.options(batchsize=self.batch_size, numPartitions=self.num_partitions))
            .mode("append")
            .save()
        )
        return int(observation.get["rows"])

    def capture_since(self, low: int | None) -> tuple[DataFrame, int | None]:
        """As for ``OperationalTable``. A row that another session commits after one with a higher
        identity was read stays behind the cursor; ``relay_committed`` finds those too."""
        latest = self.max_seq(above=low)
        high = low if latest is None else latest
        if high is None:
            return self.read().where(F.lit(False)), None
        lower = 0 if low is None else low
        rows = self._load(
            preferTimestampNTZ="true",
            partitionColumn=SEQ_COLUMN,
            lowerBound=lower,
            upperBound=max(high, lower + 1),
            numPartitions=self.num_partitions,
        )
        return _with_seq_bounds(rows, low, high), high
