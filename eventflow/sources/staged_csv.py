"""Staged CSV files: parse them into typed event rows, and write the operational table out as
a CSV dataset.

Staged files arrive as a table of physical lines (``file_name``, ``line_no``, ``line``). Line 1
of each file is its header, and data lines bind to the header by name, so files may order,
omit or add columns. Lines are parsed independently, so one large file spreads over many
tasks; only the headers (one row per file) are joined back to their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.csv import (
    csv_fields,
    csv_line,
    strip_final_cr,
    unquote_csv_field,
)
from eventflow.functions.times import format_event_time, parse_event_time
from eventflow.operators.joins import join_small_side
from eventflow.schemas import EVENT_COLUMNS, SEQ_COLUMN, SOURCE_SCHEMA

# A base-10 integer; its range is checked by the cast.
_INTEGER = r"^[+-]?[0-9]+\z"

# Field order of an exported operational table, which is also its header.
EXPORT_COLUMNS = [SEQ_COLUMN] + EVENT_COLUMNS
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)

# Records per exported file; each file starts with the header.
DEFAULT_RECORDS_PER_FILE = 100_000


def _typed(name: str, text: Column) -> Column:
    dtype = SOURCE_SCHEMA[name].dataType
    if isinstance(dtype, T.IntegerType | T.LongType):
        return F.when(text.rlike(_INTEGER), text.try_cast(dtype)).alias(name)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_event_time(text).alias(name)
    return text.alias(name)


def parse_staged_lines(lines: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Typed rows of staged CSV files, one per data line, with the file and line kept.

    A leading U+FEFF on the header and one trailing CR on any line are not content; a line
    then empty is skipped. Columns bind by exact header name in any order; a column the header
    lacks is null and other header names are ignored. An unquoted empty field is null, ``""``
    is empty text, and all other text is kept exactly. ``item_quantity`` must be a base-10
    32-bit integer and ``event_time`` an accepted wall-clock time, else null. Repeated lines
    give repeated rows.
    """
    # Split and unquote each line once, into an array of values; each column then picks its
    # value out of it. (One expression per column over the raw line would repeat the split,
    # and a fused stage that large is too big for the JVM to compile.)
    values = with_headers(lines).select(
        "file_name",
        "line_no",
        "_header",
        F.transform(csv_fields("line"), unquote_csv_field).alias("_values"),
    )
    return values.select(
        "file_name",
        "line_no",
        *[_typed(name, F.try_element_at("_values", position_in_header(name))) for name in columns],
    )


def is_data(line_no: Column, line: Column) -> Column:
    """Whether a line, without its final CR, is neither a header nor blank."""
    return (line_no > 1) & (line != "")


def with_headers(lines: DataFrame) -> DataFrame:
    """The data lines without a final CR, each with its file's column names as ``_header``; other
    columns are kept."""
    clean = lines.withColumn("line", strip_final_cr("line"))
    headers = (
        clean.where(F.col("line_no") == 1)
        .select(
            "file_name",
            F.transform(
                csv_fields(F.regexp_replace("line", "^\ufeff", "")), unquote_csv_field
            ).alias("_header"),
        )
        .dropDuplicates(["file_name"])
    )
    # One header per file: broadcast when the headers are small, else a shuffle join that
    # adaptive execution splits if one file holds most lines.
    return join_small_side(
        clean.where(is_data(F.col("line_no"), F.col("line"))),
        headers.select("file_name", "_header"),
        on=["file_name"],
        how="left",
        size=F.aggregate(F.col("_header"), F.lit(64), lambda acc, x: acc + F.coalesce(F.length(x), F.lit(0)))
        + F.length("file_name"),
    )


def position_in_header(name: str) -> Column:
    """1-based position of ``name`` in the header, null when the header lacks it."""
    pos = F.array_position("_header", F.lit(name)).cast("int")
    return F.when(pos > 0, pos)


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A CSV dataset as a table of records (``file_name``, ``line_no``, ``line``), one row per
    record, ready for ``parse_staged_lines``. ``line_no`` counts the records of a file.

    Large files are read in parts by many tasks. A line begins a record unless an odd number of
    quotes stands before it in the file, since then it lies in a quoted field. So quotes are
    counted in each part, and sums over the parts tell how each begins."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        quotes.alias("quotes"),
    )
    in_part = Window.partitionBy("file_name", "part").orderBy("at")
    odd = F.coalesce(F.sum("quotes").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    lines = lines.withColumn("odd", odd)
    # How many records begin in a part if it begins outside quotes (0), or inside (1).
    begun = [F.count_if(F.col("odd") == start).alias(f"begun_{start}") for start in (0, 1)]
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(F.sum("quotes").alias("quotes"), *begun)
    parts = parts.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    earlier = F.sum(F.when(F.col("inside") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))).over(before)
    parts = parts.select("file_name", "part", "inside", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    begins = F.col("odd") == F.col("inside")
    placed = join_small_side(lines, parts, ["file_name", "part"], size=F.length("file_name") + 24).withColumn("begins", begins)
    placed = placed.withColumn("line_no", F.col("earlier") + F.count_if("begins").over(in_part))
    alone = F.col("begins") & (F.col("quotes") % 2 == 0)
    broken = placed.where(~alone).groupBy("file_name", "line_no").agg(F.array_sort(F.collect_list(F.struct("part", "at", "line"))).alias("lines"))
    whole = broken.select("file_name", "line_no", F.array_join("lines.line", "\n").alias("line"))
    return placed.where(alone).select("file_name", "line_no", "line").unionByName(whole)


def read_staged_files(spark: SparkSession, path: str, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Typed rows of the CSV files under ``path``, of any size, with the same rules as
    ``parse_staged_lines``. A quoted line break stays in its record."""
    return parse_staged_lines(read_csv_dataset(spark, path), columns)


def export_lines(rows: DataFrame) -> DataFrame:
    """Each operational row as ``insert_seq`` and its CSV data line: eight fields in header
    order, integers in decimal, the time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, a null as an empty
    field, and quotes exactly where a value needs them."""
    values = [
        format_event_time(c) if c == "event_time" else F.col(c)
        for c in EXPORT_COLUMNS
    ]
    return rows.select(SEQ_COLUMN, csv_line(values).alias("line"))


def write_csv_dataset(
    lines: DataFrame,
    path: str,
    header: str = EXPORT_HEADER,
    records_per_file: int = DEFAULT_RECORDS_PER_FILE,
) -> None:
    """Write CSV lines as a dataset at ``path``, replacing earlier output; every file starts
    with ``header``.

    The first file holds the header alone, so an empty table is a dataset too and no task
    without rows leaves a file without a header. The writer starts a new file every ``records_per_file`` rows of a task, so the header goes
    in front of every row whose position in its task is a multiple of that number. Nothing is
    shuffled and no Python runs per row.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    starts_file = F.pmod(position, F.lit(records_per_file)) == 0
    text = F.when(starts_file, F.concat(F.lit(header + "\n"), F.col("line"))).otherwise(F.col("line"))
    alone = lines.sparkSession.sql("SELECT 1").select(F.lit(header).alias("value"))  # one task of its own
    (
        alone.union(lines.select(text.alias("value")))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", str(records_per_file))
        .text(path)
    )
