"""Which of very many 64-bit values occur in several rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.worker_memory import free_unused
from shoplens.session import materialize

# Values that are counted together, on average.
BUCKET_VALUES = 1 << 17


def held_values(rows: DataFrame, total: int, least: int, values_in: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """(value, held) for the values that `least` rows or more hold, of about `total` values.

    values_in(batch) gives the distinct values of each row. Most values belong to one row. They
    travel packed, and counted per batch, so that very frequent ones are no burden.
    """
    bits = max(0, (total // BUCKET_VALUES).bit_length())
    names = ["bucket", "values", "counts"]

    def pack(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        bucket = (values >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(starts[1:], len(values)).tolist()
        slices = list(zip(starts.tolist(), ends, strict=True)) if len(values) else []
        columns = [pa.array(bucket[starts]), *(pa.array([a[i:j].tobytes() for i, j in slices], pa.binary()) for a in (values, counts.astype(np.uint32)))]
        return pa.record_batch(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for values in values_in(batch):
                parts.append(values)
                size += len(values)
                if size >= 2 * BUCKET_VALUES:
                    yield pack(parts)
                    parts, size = [], 0
        if size:
            yield pack(parts)
        parts.clear()
        free_unused()

    def count(packed: pa.Table) -> pa.Table:
        values, counts = (np.frombuffer(b"".join(packed[c].to_pylist()), t) for c, t in (("values", np.uint64), ("counts", np.uint32)))
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        sums = np.add.reduceat(counts, starts, dtype=np.int64)
        often = sums >= least
        return pa.table({"value": values[starts][often].view(np.int64), "held": sums[often]})

    packed = rows.mapInArrow(run, "bucket long, values binary, counts binary")
    return materialize(packed.groupBy("bucket").applyInArrow(count, "value long, held long"))
