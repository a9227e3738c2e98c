"""Streams over tables stored as a folder of part files; edge cases of late events and tied ranks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.operators.stat_tests import wilcoxon_signed_rank
from shoplens.streaming import jobs


@pytest.mark.parametrize("job", [jobs.stream_behavior_window_counts, jobs.stream_daily_traffic_report])
def test_folder_of_part_files_gives_the_same_result(spark, data_root, tmp_path, job):
    one_file = f"{data_root}/sf0.001"
    spark.read.parquet(f"{one_file}/behavior_log.parquet").repartition(3).write.parquet(f"{tmp_path}/behavior_log.parquet")
    expected = sorted(map(str, job(spark, one_file).collect()))
    assert expected
    assert sorted(map(str, job(spark, str(tmp_path)).collect())) == expected


def test_an_event_is_late_from_the_first_microsecond(spark):
    start = datetime.datetime(2026, 1, 1)
    rows = [(start, start + datetime.timedelta(hours=2, microseconds=m)) for m in (0, 1)]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, ingest_time timestamp_ntz")
    assert [r[0] for r in df.orderBy("ingest_time").select(jobs.on_time()).collect()] == [True, False]


def test_wilcoxon_without_differences_has_no_pairs(spark):
    row = wilcoxon_signed_rank(spark.range(3).select(F.lit(1.0).alias("a"), F.lit(1.0).alias("b")), "a", "b").first()
    assert row.n == 0 and row.p_value is None
