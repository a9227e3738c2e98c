"""Where jobs keep the tables they write and their streaming checkpoints."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir`, or the context's checkpoint folder.

    A session on one machine that names none gets a fresh private folder. On a
    cluster an unset folder is an error, since executors do not share local disks.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "shoplens", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it with its lineage cut.

    Used where a plan reuses one intermediate result many times: the result is
    computed once, survives the loss of executors, and keeps the plan small.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def rows_per_batch(spark: SparkSession, most: int) -> Iterator[None]:
    """Send Python workers at most `most` rows at once, for what runs inside; wide rows then take less memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most) if int(before) > 0 else most))
    try:
        yield
    finally:
        spark.conf.set(name, before)
