"""Forgetting customers: their names go from every hop, their events stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.csv import csv_fields, strip_final_cr, unquote_csv_field
from eventflow.functions.json import parse_message, without_value
from eventflow.functions.text import decode_utf8
from eventflow.operators.joins import join_small_side
from eventflow.plans.inputs import load, table_path
from eventflow.schemas import MESSAGE_SCHEMA
from eventflow.sources.staged_csv import is_data, position_in_header, with_headers

_NAME_ONLY = T.StructType([MESSAGE_SCHEMA["name"]])


def erase_names(spark: SparkSession, folder: str, names: DataFrame, target: str) -> None:
    """Write a copy of the five hops in ``folder`` to the new folder ``target``, in which each name
    that ``names`` (column ``name``) lists is null. All else stays as it is, byte for byte: other
    keys of a message, other columns of a CSV file, other topics and channels.

    Names are compared exactly. Payloads that can't be read as messages have no name to compare
    and are copied unchanged, so remove those by other means if they must not hold one either."""
    names = names.where("name != ''").select("name").distinct()
    cleaned = {
        "csv_lines": _erase_in_lines(load(spark, folder, "csv_lines"), names),
        "notices": _erase_in_messages(load(spark, folder, "notices"), names, "payload"),
        "topic_records": _erase_in_messages(load(spark, folder, "topic_records"), names, "value"),
    }
    for hop in ("source_rows", "landed_rows"):
        cleaned[hop] = _replace(load(spark, folder, hop), names, F.col("name"), "name", F.lit(None).cast("string"))
    for hop, rows in cleaned.items():
        rows.write.parquet(table_path(target, hop))


def _replace(rows: DataFrame, names: DataFrame, name: Column, column: str, cleaned: Column) -> DataFrame:
    """``rows`` with ``cleaned`` in ``column`` wherever ``name`` is listed."""
    listed = names.select(F.col("name").alias("_name"), F.lit(True).alias("_listed"))
    marked = join_small_side(rows.withColumn("_name", name), listed, ["_name"], "left", size=F.octet_length("_name") + 16)
    return marked.withColumn(column, F.when(F.col("_listed"), cleaned).otherwise(F.col(column))).select(*rows.columns)


def _erase_in_messages(records: DataFrame, names: DataFrame, column: str) -> DataFrame:
    is_binary = isinstance(records.schema[column].dataType, T.BinaryType)
    read = lambda payload: parse_message(decode_utf8(payload) if is_binary else payload, _NAME_ONLY)["name"]
    # Bytes as characters of the same number, so that invalid UTF-8 survives as well.
    text = F.decode(F.col(column), "ISO-8859-1") if is_binary else F.col(column)
    cleaned = without_value(text, "name")
    cleaned = F.encode(cleaned, "ISO-8859-1") if is_binary else cleaned
    failed = F.raise_error(F.lit("a listed name could not be removed from a message")).cast(records.schema[column].dataType)
    return _replace(records, names, read(F.col(column)), column, F.when(read(cleaned).isNull(), cleaned).otherwise(failed))


def _erase_in_lines(lines: DataFrame, names: DataFrame) -> DataFrame:
    holds_data = F.coalesce(is_data(F.col("line_no"), strip_final_cr("line")), F.lit(False))
    ending = F.when(F.col("line").endswith("\r"), "\r").otherwise("")
    data = with_headers(lines.withColumn("_ending", ending)).withColumn("_at", position_in_header("name"))
    data = data.withColumn("_fields", csv_fields("line"))
    name = unquote_csv_field(F.try_element_at("_fields", F.col("_at")))
    emptied = F.array_join(F.transform("_fields", lambda field, i: F.when(i + 1 == F.col("_at"), "").otherwise(field)), ",")
    data = _replace(data, names, name, "line", emptied).withColumn("line", F.concat("line", "_ending"))
    return lines.where(~holds_data).unionByName(data.select(*lines.columns))
