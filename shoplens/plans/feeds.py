"""Landing of merchants' catalogue files in one typed product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import job_dir, materialize
from shoplens.sources.state_table import read_state, upsert
from shoplens.sources.tables import SCHEMAS, read_table

RAW = "_corrupt_record"
# CSV records end with a line feed, also where a quoted value holds others. Quotes are doubled.
# Nothing between commas is null; it is read as a control character, to tell it from a quoted empty text.
CSV_FORMAT = {"nullValue": "\0", "emptyValue": "", "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "header": False, "enforceSchema": True}
JSON_FORMAT = {"lineSep": "\n"}


def _delivered(spark: SparkSession, path: str, fmt: str, **options: object) -> DataFrame:
    """Records with the file that brought them and its time."""
    columns = [*SCHEMAS["products"].names, RAW]
    feed = read_table(spark, path, fmt, SCHEMAS["products"], **options)
    file = [F.col("_metadata.file_modification_time").alias("delivered"), F.col("_metadata.file_name").alias("file")]
    return feed.select(*columns, *file)


def land_catalogue(
    spark: SparkSession, csv_path: str, json_path: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Bring delivered products into the table at `table_path` and damaged records into the one at `quarantine_path`.

    The feed holds CSV records with the columns in table order, and JSON objects, one per line. A
    record that doesn't give all columns in their types, or no product_id, is damaged: its raw text
    goes to the quarantine, once. Null and empty text stay apart.

    Of several records of one product that of the newest file stays, so landing the same files
    again changes nothing. By default both tables are new ones. A CSV file is read by one task,
    since only its start tells quoted line breaks from ends of records; merchants should deliver
    many files rather than a huge one.
    """
    folder = job_dir(spark, "catalogue")
    table_path, quarantine_path = table_path or f"{folder}/products", quarantine_path or f"{folder}/damaged"
    records = _delivered(spark, csv_path, "csv", **CSV_FORMAT).union(_delivered(spark, json_path, "json", **JSON_FORMAT))
    # Written down first: a reader that is asked for some columns only does not notice all damage.
    records = materialize(records)
    raw = F.coalesce(RAW, F.to_json(F.struct(*SCHEMAS["products"].names)))
    damaged = records.where(F.col(RAW).isNotNull() | F.col("product_id").isNull()).select(raw.alias("record"), "file", "delivered")
    damaged = damaged.withColumn("record_id", F.sha2("record", 256))
    upsert(spark, damaged, quarantine_path, "record_id", lambda df: -F.unix_micros("delivered"))
    sound = records.where(F.col(RAW).isNull() & F.col("product_id").isNotNull()).drop(RAW)
    content = F.xxhash64(*[c for c in SCHEMAS["products"].names])
    upsert(spark, sound, table_path, "product_id", lambda df: F.struct("delivered", "file", content))
    return read_state(spark, table_path).select(*SCHEMAS["products"].names)
