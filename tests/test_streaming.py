"""Streaming jobs equal their batch counterparts, across micro-batches and a restart.

The click-stream and receipt rows below are made up for the test. Copies of a row
are placed in different files, so they reach the stream in different micro-batches
and on both sides of the restart.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.plans.clickstream import EVENT_COLUMNS, quarantine_rows, sessionize, traffic_by_day
from shoplens.plans.common import clean_events, current_receipts
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _ev(log_id, user, product, behavior, minutes, delay_minutes=1, device="ios", dwell=5.0):
    event = T0 + dt.timedelta(minutes=minutes)
    return (log_id, user, product, 100, behavior, event, event + dt.timedelta(minutes=delay_minutes), device, dwell, None)


FILES = [
    [_ev(1, 7, 50, "pv", 0), _ev(2, 7, 50, " Cart\t", 3), _ev(3, 8, 51, "buy", 5), _ev(4, None, 51, "pv", 6)],
    [_ev(5, 8, 52, "pv", 30), _ev(6, 9, 52, "click", 31), _ev(7, 9, 53, "fav", 200, delay_minutes=180)],
    # Copies of rows 1 and 5 arrive again after the restart.
    [_ev(1, 7, 50, "pv", 0), _ev(8, 7, 54, "BUY", 300), _ev(5, 8, 52, "pv", 30)],
    [_ev(9, 10, 55, "pv", 24 * 60 + 1), _ev(10, 10, 55, "pv", 24 * 60 + 2, delay_minutes=121)],
]


def _landing(spark, rows_per_file, table):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _copy_files(spark, src_folder, dst_folder, parts):
    for p in parts:
        spark.read.parquet(os.path.join(src_folder, p)).coalesce(1).write.parquet(os.path.join(dst_folder, p))


def _stream_in_two_runs(spark, table, files, run):
    """Stream the first half of the files, stop, then restart on all of them."""
    staged = _landing(spark, files, table)
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    half = len(files) // 2
    _copy_files(spark, staged, live, [f"part{i}" for i in range(half)])
    run(jobs.read_stream(spark, os.path.join(live, "*"), table, files_per_batch=1), out)
    _copy_files(spark, staged, live, [f"part{i}" for i in range(half, len(files))])
    run(jobs.read_stream(spark, os.path.join(live, "*"), table, files_per_batch=1), out)
    everything = spark.read.schema(SCHEMAS[table]).parquet(os.path.join(staged, "*"))
    return out, everything


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_ingest_restart_neither_loses_nor_repeats(spark):
    out, raw = _stream_in_two_runs(
        spark, "behavior_log", FILES, lambda s, o: jobs.ingest_stream(s, o, os.path.join(o, "_checkpoint"))
    )
    _same(spark.read.parquet(f"{out}/events").select(*EVENT_COLUMNS), clean_events(raw).select(*EVENT_COLUMNS))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.log_id for r in quarantined.select("log_id").collect()) == [4, 6]
    _same(quarantined.select("log_id", "reasons"), quarantine_rows(raw).select("log_id", "reasons"))


def test_daily_traffic_stream_equals_batch(spark):
    out, raw = _stream_in_two_runs(
        spark, "behavior_log", FILES, lambda s, o: jobs.traffic_stream(s, o, os.path.join(o, "_checkpoint"))
    )
    cols = ["event_date", "pv", "favs", "carts", "buys", "visitors", "buyers", "conversion"]
    _same(spark.read.parquet(f"{out}/report").select(*cols), traffic_by_day(clean_events(raw)).select(*cols))


def test_window_counts_drop_late_events_only(spark):
    out, raw = _stream_in_two_runs(
        spark, "behavior_log", FILES, lambda s, o: jobs.window_stream(s, o, os.path.join(o, "_checkpoint"))
    )
    got = jobs.window_counts_from_partials(jobs.read_batches(spark, f"{out}/partials"))
    on_time = clean_events(raw).where(jobs.on_time())
    w = F.window("event_time", "10 minutes")
    want = on_time.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )
    _same(got, want)
    # Event 7 came 3 hours late and event 10 two hours and a minute late: neither counts.
    assert got.agg(F.sum("events")).first()[0] == 6


def test_session_stream_equals_batch_and_closes_only_final_sessions(spark):
    out, raw = _stream_in_two_runs(
        spark, "behavior_log", FILES, lambda s, o: jobs.session_stream(s, o, os.path.join(o, "_checkpoint"))
    )
    on_time = clean_events(raw).where(jobs.on_time())
    want = sessionize(on_time).select(*jobs.SESSION_COLUMNS)
    _same(sessionize(jobs.read_batches(spark, f"{out}/events")).select(*jobs.SESSION_COLUMNS), want)
    closed = spark.read.parquet(f"{out}/closed").select(*jobs.SESSION_COLUMNS)
    # Every closed session is final: it appears unchanged in the full result.
    assert closed.exceptAll(want).count() == 0
    # The last batch reaches the next day, so every session of the first day is
    # closed, including user 7's second one, though user 7 is absent from that batch.
    first_day = want.where(F.to_date("session_start") == dt.date(2026, 3, 1))
    _same(closed.where(F.to_date("session_start") == dt.date(2026, 3, 1)), first_day)


def test_replayed_batch_closes_each_session_once(spark):
    out = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    first = [_ev(1, 7, 50, "pv", 0), _ev(2, 7, 50, "pv", 60), _ev(3, 8, 51, "buy", 240)]
    second = [_ev(4, 7, 50, "pv", 300), _ev(5, 9, 51, "pv", 24 * 60)]
    batches = [clean_events(spark.createDataFrame(rows, SCHEMAS["behavior_log"])) for rows in (first, second)]
    # Each batch runs again, as after a crash before its progress was noted.
    for batch_id in (0, 0, 1, 1):
        jobs.close_sessions(batches[batch_id], batch_id, out)
    closed = spark.read.parquet(f"{out}/closed").select("user_id", "session_no").collect()
    assert sorted(map(tuple, closed)) == [(7, 1), (7, 2), (7, 3), (8, 1)]


def _rc(receipt_id, status, minutes, amount=None):
    t = T0 + dt.timedelta(minutes=minutes)
    return (receipt_id, 7, status, T0, t, "card" if amount else None, amount, 0.0, None)


RECEIPT_FILES = [
    [_rc(1, "created", 0), _rc(1, "paid", 5, 10.0), _rc(2, "created", 0)],
    # A newer version of receipt 1 arrives before an older one.
    [_rc(1, " Shipped", 30, 10.0), _rc(2, "cancelled", 9)],
    [_rc(1, "paid", 5, 10.0), _rc(2, "created", 0), _rc(3, "created", 1)],
    [_rc(3, "paid", 2, 5.0), _rc(3, "cancelled", 2)],
]


def test_receipt_merge_stream_equals_batch(spark):
    out, raw = _stream_in_two_runs(
        spark,
        "receipts",
        RECEIPT_FILES,
        lambda s, o: jobs.receipt_stream(s, f"{o}/current", os.path.join(o, "_checkpoint")),
    )
    cols = ["receipt_id", "status", "updated_time", "paid_amount"]
    _same(spark.read.parquet(f"{out}/current").select(*cols), current_receipts(raw).select(*cols))
    statuses = {r.receipt_id: r.status for r in spark.read.parquet(f"{out}/current").collect()}
    assert statuses == {1: "shipped", 2: "cancelled", 3: "cancelled"}


def test_sessions_take_two_shuffles_and_count_copies_once(spark):
    rows = [(1, i, f"2026-01-0{d} {t}", "buy" if i == 2 else "pv", p) for i, d, t, p in [
        (1, 1, "23:40:00", 7), (2, 1, "23:59:00", 8), (2, 1, "23:59:00", 8), (3, 2, "00:29:00", 7), (4, 2, "00:59:01", 7), (5, 2, "12:00:00", 9),
    ]]
    events = spark.createDataFrame(rows, "user_id long, log_id long, event_time string, behavior string, product_id long")
    found = sessionize(events.withColumn("event_time", F.col("event_time").cast("timestamp_ntz")))
    assert sorted((r.session_no, r.events, r.buys, r.products) for r in found.collect()) == [(1, 3, 1, 2), (2, 1, 0, 1), (3, 1, 0, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 2


def test_session_stream_remembers_only_what_sessions_need(spark, sf001, tmp_path, monkeypatch):
    seen = []

    def noted(batch, batch_id, out):
        seen.append(batch.columns)
        jobs.write_batch(batch, out, batch_id)

    monkeypatch.setattr(jobs, "close_sessions", noted)
    jobs.session_stream(jobs.table_stream(spark, sf001, "behavior_log"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert seen
    assert all(columns == jobs.SESSION_EVENT_COLUMNS for columns in seen)
