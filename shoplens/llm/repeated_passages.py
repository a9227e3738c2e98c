"""Removal of passages that documents with a smaller id hold already.

A byte goes when a string of 50 bytes around it also starts in an earlier document. Every
such string is filed under its anchor, the 16 bytes in it with the smallest hash, so equal
strings meet under one anchor. Only anchors found in several documents are followed up:
the strings under them are compared in the order of the documents' ids, so that a task
needs to remember nothing but the distinct strings of one anchor.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import read_table, row_key
from shoplens.llm.held_values import held_values
from shoplens.llm.shingles import mix, substring_hashes
from shoplens.llm.slots import in_slots, slot_table, slots_for
from shoplens.session import materialize, rows_per_batch

LENGTH = 50
ANCHOR = 16
# Strings in a window: those that can share one anchor.
STRINGS = LENGTH - ANCHOR + 1
SPAN = LENGTH + STRINGS - 1
ROWS_AT_ONCE = 20_000
# Bytes of a long text, and documents of a batch, that are worked on at once.
SEGMENT = 1 << 18
DOCS_AT_ONCE = 500
# Rows sent to a worker at once.
BATCH_ROWS = 1000


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to STRINGS neighbouring strings with the same anchor: its hash, the first start and their number."""
    low = substring_hashes(data, ANCHOR)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = 1
    while 2 * width <= STRINGS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[STRINGS - width : STRINGS - width + n])
    first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    lengths = np.diff(first, append=n)
    if lengths.max() > STRINGS:
        since = np.arange(n) - np.repeat(first, lengths)
        first = np.flatnonzero(since % STRINGS == 0)
        lengths = np.diff(first, append=n)
    return low[first], first, lengths


def _each(batch: pa.RecordBatch, only: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """doc_id, row key and bytes of the documents whose row key is in the slot table `only`."""
    for at in range(0, batch.num_rows, DOCS_AT_ONCE):
        part = batch.slice(at, DOCS_AT_ONCE)
        part = part.filter(pa.array(in_slots(only, part["row"].to_numpy())))
        for doc_id, key, text in zip(part["doc_id"].to_pylist(), part["row"].to_pylist(), part["text"], strict=True):
            yield doc_id, key, np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _segments(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text and where they start; each string lies whole in the one that it starts in."""
    for at in range(0, len(data), SEGMENT):
        yield at, data[at : at + SEGMENT + LENGTH - 1]


def _anchors(data: np.ndarray) -> np.ndarray:
    found = [np.unique(anchor_runs(part)[0]) for _, part in _segments(data)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _string_hashes(spans: np.ndarray) -> np.ndarray:
    """Hashes of the STRINGS strings in each row of SPAN bytes."""
    hashes = np.zeros((len(spans), STRINGS), np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    value = np.zeros(len(spans), np.uint64)
    drop = np.uint64(pow(int(step), LENGTH, 1 << 64))
    wide = mix(spans.astype(np.uint64) + np.uint64(1))
    for i in range(SPAN):
        value = value * step + wide[:, i]
        if i >= LENGTH:
            value = value - wide[:, i - LENGTH] * drop
        if i >= LENGTH - 1:
            hashes[:, i - LENGTH + 1] = value
    return mix(hashes)


def _earlier_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor and document; gives (row, start, mask): which strings an earlier document holds."""
    last, seen, owner = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            anchor, doc, n = (part[c].to_numpy() for c in ("anchor", "doc_id", "n"))
            spans = np.frombuffer(b"".join(s.ljust(SPAN, b"\0") for s in part["span"].to_pylist()), np.uint8).reshape(-1, SPAN)
            # The anchor belongs to the string, so hashes of different anchors do not meet.
            hashes = _string_hashes(spans)
            inside = np.arange(STRINGS) < n[:, None]
            row, _ = np.nonzero(inside)
            flat = hashes[inside]
            if last is not None and anchor[0] != last:
                seen, owner = seen[:0], owner[:0]
            every, docs = np.concatenate([seen, flat]), np.concatenate([owner, doc[row]])
            values, first, inverse = np.unique(every, return_index=True, return_inverse=True)
            earlier = docs[first][inverse[len(seen) :]] < doc[row]
            masks = np.zeros(inside.shape, bool)
            masks[inside] = earlier
            masks = masks @ (1 << np.arange(STRINGS, dtype=np.int64))
            hit = np.flatnonzero(masks)
            yield pa.record_batch([part["row"].take(pa.array(hit)), part["start"].take(pa.array(hit)), pa.array(masks[hit])], names=["row", "start", "mask"])
            # Keep the strings of the anchor that may go on in the next part.
            last = anchor[-1]
            going_on = np.concatenate([np.full(len(seen), anchor[0] == last), anchor[row] == last])[first]
            seen, owner = values[going_on], docs[first][going_on]


def _cut(raw: bytes, starts: np.ndarray, masks: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the number of gaps."""
    step = np.zeros(len(raw) + 1, np.int64)
    at = (starts[:, None] + np.arange(STRINGS))[(masks[:, None] >> np.arange(STRINGS)) & 1 == 1]
    np.add.at(step, at, 1)
    np.add.at(step, at + LENGTH, -1)
    gone = np.cumsum(step[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())


def _found_strings(texts: DataFrame) -> tuple[Broadcast, DataFrame]:
    """A slot table of the rows to search, one of each text, and (row, starts, masks) of the strings that earlier documents hold."""
    # Copies of a whole earlier text need no search.
    originals = texts.groupBy(F.xxhash64("text").alias("copies"), F.octet_length("text").alias("size"))
    originals = materialize(originals.agg(F.min_by("row", "doc_id").alias("row")))
    size = originals.agg(F.sum("size")).first()[0] or 0
    originals = slot_table(originals, "row")

    def anchors_in(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (_anchors(data) for _, _, data in _each(batch, originals.value))

    # On average an anchor serves half of the strings that can share one.
    anchors = held_values(texts, 2 * size // STRINGS, 2, anchors_in)
    shared = slot_table(anchors, "value", slots_for(anchors.count()))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, key, text in itertools.chain.from_iterable(_each(b, originals.value) for b in batches):
            for at, data in _segments(text):
                anchor, start, n = anchor_runs(data)
                keep = in_slots(shared.value, anchor)
                anchor, start, n = anchor[keep], start[keep], n[keep]
                if not len(start):
                    continue
                padded = np.concatenate([data, np.zeros(SPAN, np.uint8)])
                sizes = LENGTH - 1 + n
                found = np.lib.stride_tricks.sliding_window_view(padded, SPAN)[start][np.arange(SPAN) < sizes[:, None]]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(found)]).cast(pa.binary())
                same = [pa.array(np.full(len(start), v, np.int64)) for v in (doc_id, key)]
                yield pa.record_batch([pa.array(anchor.view(np.int64)), *same, pa.array(at + start), pa.array(n), spans], names=["anchor", "doc_id", "row", "start", "n", "span"])

    found = texts.mapInArrow(spans, "anchor long, doc_id long, row long, start long, n long, span binary")
    found = found.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    masks = found.mapInArrow(_earlier_strings, "row long, start long, mask long").distinct()
    masks = materialize(masks.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("mask").alias("masks")))
    shared.destroy()
    return originals, masks


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes left) for every row of `docs`.

    Texts are taken as UTF-8, null as empty; a cut may fall within a character. Rows with the
    same id leave each other alone. Rows without an id come after all others.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "text", F.col("doc_id").alias("given_id"))
    docs = docs.withColumn("row", row_key())
    texts = docs.select("doc_id", "row", "text")
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        originals, masks = _found_strings(texts)
    affected = slot_table(masks, "row")

    def state(keys: pd.Series) -> pd.Series:
        """0: a copy of an earlier text; 1: nothing was found in it; 2: something may have been."""
        keys = keys.to_numpy()
        return pd.Series(np.where(in_slots(originals.value, keys), 1 + in_slots(affected.value, keys), 0))

    def cut(texts: pd.Series, starts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t.encode(), s, m) for t, s, m in zip(texts, starts, masks, strict=True)], columns=["kept", "n_removed", "n_spans"])

    # Texts without a find stay where they are; only the others move to their masks.
    docs = docs.withColumn("state", F.pandas_udf(state, "int")("row"))
    whole = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    n_bytes = F.length(whole).cast("long").alias("n_bytes")
    hit = docs.where("state = 2").join(masks, "row", "left")
    none = F.array().cast("array<long>")
    hit = hit.select("given_id", n_bytes, F.pandas_udf(cut, "kept binary, n_removed long, n_spans long")(F.coalesce("text", F.lit("")), F.coalesce("starts", none), F.coalesce("masks", none)).alias("x"))
    gone = (F.col("state") == 0) & (F.length(whole) >= LENGTH)
    rest = docs.where("state < 2").select(
        "given_id", n_bytes, F.when(gone, F.length(whole)).otherwise(0).cast("long"), gone.cast("long"),
        F.when(gone, F.lit(b"")).otherwise(whole),
    )
    return hit.select(F.col("given_id").alias("doc_id"), "n_bytes", "x.n_removed", "x.n_spans", "x.kept").union(rest)


def remove_repeated_corpus_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are gone, as a digest."""
    kept = remove_earlier_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
