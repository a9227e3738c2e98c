"""Structured Streaming versions of the click-stream, exposure and receipt jobs.

Every job reads its raw table as a file stream with the declared schema, keeps
its progress and de-duplication state in a checkpoint under the shared folder,
and hands each micro-batch to a writer that is idempotent per batch id: a batch
replayed after a failure or restart overwrites its own output instead of adding
to it. Copies of a row are dropped by streaming de-duplication, so they count
once even when they arrive in different micro-batches or around a restart.

Aggregating jobs append small per-batch partial aggregates (one row per user and
day, or per user and window) and read their result by merging the partials.
Unlike append-mode windowed aggregation, this also reports the windows still
open when the input ends, and it needs no state beyond the de-duplication keys.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.clickstream import (
    EVENT_COLUMNS,
    SESSION_GAP_SECONDS,
    quarantine_rows,
    sessionize,
    traffic_from_user_days,
    user_day_counts,
)
from shoplens.plans.common import CLEAN_EVENTS_CTE, exposure_arms, is_clean_event, normalize_events, ts
from shoplens.plans.receipts import RECEIPT_COLUMNS, merge_receipt_feed
from shoplens.session import job_dir
from shoplens.sources.state_table import read_current, read_state, upsert
from shoplens.sources.tables import SCHEMAS, table_path

# Events whose ingest_time is more than this after event_time are late.
LATENESS = 2 * 3600


def read_stream(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in `folder` (those matching `pattern`, if given) as a
    stream of one raw table, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """`<tables_dir>/<table>.parquet`, one file or a folder of part files, read as a stream."""
    path = table_path(tables_dir, table)
    name = os.path.basename(path)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if any(os.path.basename(f) == name for f in files):
        return read_stream(spark, tables_dir, table, pattern=name)
    return read_stream(spark, path, table)


def run_available(stream: DataFrame, on_batch, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one batch's output to its own folder, replacing it when the batch is replayed."""
    df.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))


def read_batch(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """One batch written by write_batch under `out`."""
    return spark.read.parquet(os.path.join(out, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """All batches written by write_batch under `out`."""
    return spark.read.parquet(out).drop("batch_id")


def unique_log_rows(log: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each raw click-stream row once, across batches and restarts.

    Without a `horizon` every log_id seen is kept in the de-duplication state, so
    copies are dropped however far apart they arrive; use a disk-backed state
    store at scale. Copies are exact and share ingest_time, so when the feed is
    known to arrive in ingest_time order, a horizon (such as "1 hour") bounds the
    state: keys older than the newest ingest_time minus the horizon are evicted.
    Watermarks need a session-zone timestamp, so a converted copy of ingest_time
    carries it.
    """
    if horizon is None:
        return log.dropDuplicates(["log_id"])
    marked = log.withColumn("_arrived", F.col("ingest_time").cast("timestamp"))
    return marked.withWatermark("_arrived", horizon).dropDuplicates(["log_id", "_arrived"]).drop("_arrived")


def clean_event_stream(log: DataFrame) -> DataFrame:
    return normalize_events(unique_log_rows(log.where(is_clean_event())))


# ---------------------------------------------------------------- ingest


def ingest_stream(log: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append clean events to `<out_dir>/events` and invalid rows to `<out_dir>/quarantine`."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(normalize_events(batch.where(is_clean_event())).select(*EVENT_COLUMNS), f"{out_dir}/events", batch_id)
        write_batch(quarantine_rows(batch), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_available(unique_log_rows(log), on_batch, checkpoint)


def stream_ingest_behavior_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming ingest of the click-stream; returns the cleaned event table."""
    out_dir = out_dir or job_dir(spark, "stream_ingest_behavior_log")
    ingest_stream(table_stream(spark, tables_dir, "behavior_log"), out_dir, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/events").select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- daily traffic


def traffic_stream(log: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append per-batch user-day counts, and refresh the report rows of the days each batch touches."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        write_batch(user_day_counts(batch), f"{out_dir}/partials", batch_id)
        # At most one row per calendar day, so the broadcast stays small.
        days = batch.select("event_date").distinct()
        partials = read_batches(spark, f"{out_dir}/partials").join(F.broadcast(days), "event_date", "left_semi")
        rows = traffic_report_from_partials(partials)
        total = F.col("pv") + F.col("favs") + F.col("carts") + F.col("buys")
        # A day's counts only grow, so the row built from more partials wins.
        upsert(spark, rows.withColumn("_events", total), f"{out_dir}/report", "event_date", lambda df: F.col("_events"))
        batch.unpersist()

    run_available(clean_event_stream(log), on_batch, checkpoint)


def traffic_report_from_partials(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("event_date", "user_id").agg(
        *[F.sum(b).alias(b) for b in ("pv", "fav", "cart", "buy")]
    )
    return traffic_from_user_days(per_user)


def stream_daily_traffic_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily traffic report kept current from the click-stream; late events are kept."""
    out_dir = out_dir or job_dir(spark, "stream_daily_traffic_report")
    traffic_stream(table_stream(spark, tables_dir, "behavior_log"), out_dir, f"{out_dir}/_checkpoint")
    cols = ["event_date", "pv", "favs", "carts", "buys", "visitors", "buyers", "conversion"]
    return read_current(spark, f"{out_dir}/report", cols)


# ---------------------------------------------------------------- ten-minute windows


def on_time(max_delay_seconds: int = LATENESS) -> Column:
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingest_time"))
    return delay <= max_delay_seconds * 1_000_000


def window_stream(log: DataFrame, out_dir: str, checkpoint: str, minutes: int = 10) -> None:
    """Append per-batch event counts per window, behavior and user; late events are dropped."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        w = F.window("event_time", f"{minutes} minutes")
        counts = batch.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "behavior", "user_id").agg(
            F.count(F.lit(1)).alias("events")
        )
        write_batch(counts, f"{out_dir}/partials", batch_id)

    run_available(clean_event_stream(log.where(on_time())), on_batch, checkpoint)


def window_counts_from_partials(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("window_start", "window_end", "behavior", "user_id").agg(F.sum("events").alias("events"))
    return per_user.groupBy("window_start", "window_end", "behavior").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("users")
    )



# Ten-minute counts of on-time clean events in DuckDB SQL, for checking the stream.
WINDOW_COUNTS_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, w AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start, behavior, user_id
    FROM clean WHERE epoch_us(ingest_time) - epoch_us(event_time) <= 7200000000
)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM w GROUP BY 1, 3
"""


def stream_behavior_window_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten-minute event and user counts per behavior; events over two hours late are dropped."""
    out_dir = out_dir or job_dir(spark, "stream_behavior_window_counts")
    window_stream(table_stream(spark, tables_dir, "behavior_log"), out_dir, f"{out_dir}/_checkpoint")
    return window_counts_from_partials(read_batches(spark, f"{out_dir}/partials"))


# ---------------------------------------------------------------- sessions

SESSION_EVENT_COLUMNS = ["user_id", "log_id", "event_time", "ingest_time", "behavior", "product_id"]
SESSION_COLUMNS = ["user_id", "session_no", "session_start", "session_end", "events", "buys", "products"]


def close_sessions(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add one batch of on-time clean events to the sessions under `out_dir`; see session_stream()."""
    spark = batch.sparkSession
    write_batch(batch.select(*SESSION_EVENT_COLUMNS), f"{out_dir}/events", batch_id)
    # What is written once is read again where it is needed, instead of being kept a second time.
    tail = read_batch(spark, f"{out_dir}/events", batch_id)
    if batch_id > 0:
        previous = read_batch(spark, f"{out_dir}/open", batch_id - 1)
        tail = tail.unionByName(previous.select(*SESSION_EVENT_COLUMNS)).dropDuplicates(["log_id"])
    newest = tail.agg(F.max("ingest_time")).first()[0]
    still_open = tail
    if newest is not None:
        cutoff = ts(newest.isoformat(sep=" ")) - F.expr(f"INTERVAL {LATENESS + SESSION_GAP_SECONDS} SECONDS")
        closed = sessionize(tail).where(F.col("session_end") < cutoff)
        done = read_state(spark, f"{out_dir}/closed")
        if done is not None:
            # Only earlier batches count, so that a replayed one gives the same numbers.
            done = done.where(F.col("batch_id") < batch_id).join(tail.select("user_id").distinct(), "user_id", "left_semi")
            last = done.groupBy("user_id").agg(F.max("session_no").alias("_last_no"))
            number = F.col("session_no") + F.coalesce("_last_no", F.lit(0))
            closed = closed.join(last, "user_id", "left").withColumn("session_no", number.cast("int"))
        write_batch(closed.select(*SESSION_COLUMNS), f"{out_dir}/closed", batch_id)
        ends = read_batch(spark, f"{out_dir}/closed", batch_id).groupBy("user_id").agg(F.max("session_end").alias("_closed_end"))
        still_open = tail.join(ends, "user_id", "left").where(
            F.col("_closed_end").isNull() | (F.col("event_time") > F.col("_closed_end"))
        ).select(*SESSION_EVENT_COLUMNS)
    write_batch(still_open, f"{out_dir}/open", batch_id)


def session_stream(log: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append on-time clean events to `<out_dir>/events` and closed sessions to `<out_dir>/closed`.

    An on-time event is at most two hours late, and the feed arrives in ingest
    order, so no later event can fall before (newest ingest_time - 2 hours). A
    session ending more than the 30-minute gap before that point can neither grow
    nor be split, and neither can the ones before it: such sessions are written
    once, under their final numbers.

    Each batch works only on the open tail: the events not yet in a closed
    session, carried from batch to batch in `<out_dir>/open/batch_id=N`, plus the
    batch itself. Batch N reads only what earlier batches wrote and replaces its own
    output, so a replayed batch leaves the same sessions and the same tail.
    """
    events = normalize_events(log.where(on_time() & is_clean_event())).select(*SESSION_EVENT_COLUMNS)
    run_available(unique_log_rows(events), lambda batch, batch_id: close_sessions(batch, batch_id, out_dir), checkpoint)


def stream_user_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of the live click-stream, closing after 30 idle minutes; events over
    two hours late are ignored. Returns the sessions of everything streamed so far,
    the still-open ones included."""
    out_dir = out_dir or job_dir(spark, "stream_user_sessions")
    session_stream(table_stream(spark, tables_dir, "behavior_log"), out_dir, f"{out_dir}/_checkpoint")
    return sessionize(read_batches(spark, f"{out_dir}/events")).select(*SESSION_COLUMNS)


# ---------------------------------------------------------------- experiments


def exposure_stream(exposures: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append per-batch totals per experiment, arm and user, each exposure counted once.

    Nothing is promised about the order of exposures, so the de-duplication keeps
    every exposure id it has seen; use a disk-backed state store at scale.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("experiment", "arm", "user_id").agg(
            F.count(F.lit(1)).alias("exposures"),
            F.count_if(F.col("converted")).alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
        write_batch(totals, f"{out_dir}/partials", batch_id)

    run_available(exposure_arms(exposures), on_batch, checkpoint)


def running_counts_from_partials(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("experiment", "arm", "user_id").agg(
        F.sum("exposures").alias("exposures"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")
    )
    return per_user.groupBy("experiment", "arm").agg(
        F.sum("exposures").cast("long").alias("exposures"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count("user_id").alias("users"),
    )



# Exposure, conversion, revenue and user totals per arm in DuckDB SQL, for checking the stream.
RUNNING_COUNTS_SQL = """
WITH e AS (
    SELECT DISTINCT ON (exposure_id) *, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS v FROM ab_exposures
), a AS (
    SELECT *, CASE WHEN v IN ('control', 'a') THEN 'control' WHEN v IN ('treatment', 'b') THEN 'treatment' END AS arm FROM e
)
SELECT experiment, arm, count(*) AS exposures, count(*) FILTER (WHERE converted) AS conversions,
       coalesce(sum(revenue), 0) AS revenue, count(DISTINCT user_id) AS users
FROM a WHERE arm IS NOT NULL GROUP BY 1, 2
"""


def stream_ab_running_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live exposure, conversion, revenue and user totals per experiment arm."""
    out_dir = out_dir or job_dir(spark, "stream_ab_running_counts")
    exposure_stream(table_stream(spark, tables_dir, "ab_exposures"), out_dir, f"{out_dir}/_checkpoint")
    return running_counts_from_partials(read_batches(spark, f"{out_dir}/partials"))


# ---------------------------------------------------------------- receipts


def receipt_stream(feed: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert each micro-batch of receipt versions into the current-receipts table."""
    run_available(feed, lambda batch, batch_id: merge_receipt_feed(batch.sparkSession, batch, target), checkpoint)


def stream_merge_receipt_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current-receipts table kept up to date from the receipt change feed."""
    out_dir = out_dir or job_dir(spark, "stream_merge_receipt_versions")
    receipt_stream(table_stream(spark, tables_dir, "receipts"), f"{out_dir}/current", f"{out_dir}/_checkpoint")
    return read_current(spark, f"{out_dir}/current", RECEIPT_COLUMNS)
