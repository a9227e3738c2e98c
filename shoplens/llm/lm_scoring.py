"""Language-model scores of documents by stupid backoff.

The model is the corpus itself: a table of counts of all token pairs, partitioned by the
pairs' hash. The documents' own pairs are exploded, joined to the counts and summed for each
document. Pairs come in blocks of documents, one row for each pair and block with the
documents that hold it, so that rows stay few. A document is scored by all others: its own
pairs and tokens are taken off every count. What no other document holds backs off to single
tokens.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import read_table
from shoplens.llm.packing import TEXTS_AT_ONCE, TOKENIZER_FILE, word_ids
from shoplens.session import materialize, rows_per_batch

BACKOFF = 0.4
# Begins every document, as the token before its first.
START_ID = 49_406
VOCABULARY = 1 << 16
BLOCK_DOCS = 4096
# Documents of a block whose pairs are worked on at once, in wide columns; then they are kept narrow.
DOCS_AT_ONCE = 256
# Blocks for which a task holds sums before it passes them on.
HELD_BLOCKS = 1024
NO_ID = -(1 << 63)
# A document with a pair: how often it holds the pair, and any pair with the same first or second token.
# Nearly all of these counts fit a byte.
NARROW = np.dtype([("doc", "<u2"), ("n", "u1"), ("begun", "u1"), ("ended", "u1")])
WIDE = np.dtype([("doc", "<u2"), ("n", "<u4"), ("begun", "<u4"), ("ended", "<u4")])
# All documents of a block, and sums over their pairs that others hold.
DOC = np.dtype([("id", "<i8"), ("n", "<i8"), ("score", "<f8")])
SUM = np.dtype([("doc", "<u2"), ("n", "<i8"), ("score", "<f8")])


def document_pairs(ids: np.ndarray) -> np.ndarray:
    """The pairs of neighbouring tokens, as first * VOCABULARY + second."""
    ids = ids.astype(np.int64)
    return np.concatenate([[START_ID], ids])[:-1] * VOCABULARY + ids


def _counts_of(tokens: np.ndarray, among: np.ndarray) -> np.ndarray:
    known, n = np.unique(among, return_counts=True)
    return n[np.searchsorted(known, tokens)]


def distinct_pairs(ids: np.ndarray, doc: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a document, and its counts for each as WIDE."""
    every = document_pairs(ids)
    pairs, n = np.unique(every, return_counts=True)
    own = np.zeros(len(pairs), WIDE)
    if len(pairs):
        own["doc"], own["n"] = doc, n
        own["begun"] = _counts_of(pairs // VOCABULARY, every // VOCABULARY)
        own["ended"] = _counts_of(pairs % VOCABULARY, ids)
    return pairs, own


def _token_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """row (a number), doc_id and the text's token ids as unsigned 16-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        for batch in batches:
            ids = [np.frombuffer(known.encode(t.as_py() or ""), "<u4").astype("<u2").tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["row"], batch["doc_id"], pa.array(ids, pa.binary())], names=["row", "doc_id", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "row long, doc_id long, ids binary")


def _first_places(values: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.append(np.zeros(min(1, len(values)), np.int64), np.flatnonzero(values[1:] != values[:-1]) + 1)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # All texts are tokenized by now, and the workers need the room.
    word_ids.cache_clear()
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_DOCS):
            pairs = np.concatenate([document_pairs(np.frombuffer(ids.as_py(), "<u2")) for ids in batch["ids"].slice(at, BLOCK_DOCS)])
            pairs.sort()
            first = _first_places(pairs)
            yield pa.record_batch([pa.array(pairs[first]), pa.array(np.diff(first, append=len(pairs)))], names=["pair", "count"])


def _log_backed_off(pair: np.ndarray, own: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """The log score of a pair that no other document holds, but for the number of tokens in the other documents.

    A token that occurs nowhere else scores as if it did once.
    """
    return np.log(BACKOFF * np.maximum(seconds[pair % VOCABULARY] - own["ended"], 1))


def _pair_blocks(tokens: DataFrame, seconds: np.ndarray) -> DataFrame:
    """Rows (pair, block, wide, own): the documents of a block that hold the pair, as WIDE or NARROW.

    Each block also has a row whose pair is negative and whose `own` lists its documents, as
    DOC, with their scores if all pairs backed off. `seconds` counts the pairs that end with each token.
    """
    names = ["pair", "block", "wide", "own"]

    def rows(block: int, pairs: np.ndarray, own: np.ndarray, wide: bool) -> Iterator[pa.RecordBatch]:
        first = _first_places(pairs)
        for i in range(0, len(first), 20_000):
            starts = first[i : i + 20_000]
            end = first[i + 20_000] if i + 20_000 < len(first) else len(pairs)
            offsets = (np.append(starts, end) - starts[0]).astype(np.int32) * own.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(own[starts[0] : end].tobytes())]
            lists = pa.BinaryArray.from_buffers(pa.binary(), len(starts), buffers)
            same = [pa.array(np.full(len(starts), v)) for v in (block, wide)]
            yield pa.record_batch([pa.array(pairs[starts]), *same, lists], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                block = part["row"][0].as_py()
                docs = np.zeros(part.num_rows, DOC)
                docs["id"] = [NO_ID if i is None else i for i in part["doc_id"].to_pylist()]
                kept: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
                for i in range(0, len(docs), DOCS_AT_ONCE):
                    found = [distinct_pairs(np.frombuffer(ids.as_py(), "<u2"), doc) for doc, ids in enumerate(part["ids"].slice(i, DOCS_AT_ONCE), i)]
                    pairs, own = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                    docs["n"] += np.bincount(own["doc"], own["n"], len(docs)).astype(np.int64)
                    docs["score"] += np.bincount(own["doc"], own["n"] * _log_backed_off(pairs, own, seconds), len(docs))
                    wide = np.maximum(own["begun"], own["ended"]) > 255
                    kept[False].append((pairs[~wide], own[~wide].astype(NARROW)))
                    kept[True].append((pairs[wide], own[wide]))
                docs["score"] -= docs["n"] * np.log(np.maximum(seconds.sum() - docs["n"], 1))
                yield pa.record_batch([pa.array([-1 - block]), pa.array([block]), pa.array([True]), pa.array([docs.tobytes()])], names=names)
                for wide in (False, True):
                    pairs, own = (np.concatenate([k[i] for k in kept[wide]]) for i in (0, 1))
                    del kept[wide]
                    order = np.argsort(pairs, kind="stable")
                    yield from rows(block, pairs[order], own[order], wide)

    return tokens.mapInArrow(run, "pair long, block long, wide boolean, own binary")


def _gains(joined: DataFrame, firsts: np.ndarray, seconds: np.ndarray) -> DataFrame:
    """Rows (block, docs, sums): the blocks' lists of documents, and sums of what pairs that others hold add to the scores."""
    names = ["block", "docs", "sums"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for block, (n, score) in held.items():
                doc = np.flatnonzero(n)
                sums = np.zeros(len(doc), SUM)
                sums["doc"], sums["n"], sums["score"] = doc, n[doc], score[doc]
                yield pa.record_batch([pa.array([block]), pa.array([None], pa.binary()), pa.array([sums.tobytes()])], names=names)
            held.clear()

        for batch in batches:
            pair, block, wide, count = (batch[c].to_numpy(zero_copy_only=False) for c in ("pair", "block", "wide", "count"))
            for i in np.flatnonzero(pair < 0):
                yield pa.record_batch([pa.array(block[i : i + 1]), pa.array([batch["own"][i].as_py()]), pa.array([None], pa.binary())], names=names)
            for kind, keep in ((NARROW, np.flatnonzero((pair >= 0) & ~wide)), (WIDE, np.flatnonzero((pair >= 0) & wide))):
                if not len(keep):
                    continue
                lists = batch["own"].take(pa.array(keep)).to_pylist()
                own = np.frombuffer(b"".join(lists), kind)
                row = np.repeat(keep, [len(x) // kind.itemsize for x in lists])
                others = count[row] - own["n"]
                own, row, others = own[others > 0], row[others > 0], others[others > 0]
                n = own["n"].astype(np.int64)
                begun = firsts[pair[row] // VOCABULARY] - own["begun"]
                score = n * (np.log(others / begun) - _log_backed_off(pair[row], own, seconds))
                blocks, place = np.unique(block[row], return_inverse=True)
                at = place * BLOCK_DOCS + own["doc"]
                n, score = (np.bincount(at, w, len(blocks) * BLOCK_DOCS).reshape(-1, BLOCK_DOCS) for w in (n, score))
                for i, b in enumerate(blocks.tolist()):
                    if b not in held:
                        if len(held) == HELD_BLOCKS:
                            yield from passed_on()
                        held[b] = np.zeros((2, BLOCK_DOCS))
                    held[b] += [n[i], score[i]]
        yield from passed_on()

    return joined.mapInArrow(run, "block long, docs binary, sums binary")


def _totals(parts: DataFrame, n_tokens: int) -> DataFrame:
    """A row for each document, from its block's rows; `n_tokens` is the size of the corpus."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes | None, bytes | None]]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("block", "docs", "sums")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in itertools.groupby(rows(batches), lambda r: r[0]):
            docs, total = np.zeros(0, DOC), np.zeros((2, BLOCK_DOCS))
            for _, found, sums in parts:
                if found is not None:
                    docs = np.frombuffer(found, DOC)
                else:
                    sums = np.frombuffer(sums, SUM)
                    total[:, sums["doc"]] += [sums["n"], sums["score"]]
            ids, n = docs["id"].copy(), docs["n"].copy()
            shared, gain = total[:, : len(docs)]
            score = docs["score"] + gain + shared * np.log(np.maximum(n_tokens - n, 1))
            columns = [pa.array(ids, mask=ids == NO_ID), pa.array(n), pa.array(score)]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "log_score"])

    by_block = parts.repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(run, "doc_id long, n_tokens long, log_score double")


def score_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, log_score (summed over all tokens) and mean_log_score for every row of `docs`.

    Null and blank texts have no tokens, a log_score of 0 and no mean. Repeated rows are
    documents of their own, which predict each other. An empty table gives no rows.
    """
    with rows_per_batch(docs.sparkSession, TEXTS_AT_ONCE):
        tokens = materialize(_token_table(docs, tokenizer_path))
    counts = materialize(tokens.mapInArrow(_count_pairs, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")))
    # One number for each token of the vocabulary.
    sums = []
    for token in (F.floor(F.col("pair") / VOCABULARY), F.col("pair") % VOCABULARY):
        n = np.zeros(VOCABULARY, np.int64)
        for r in counts.groupBy(token.cast("int").alias("token")).agg(F.sum("count").alias("n")).collect():
            n[r.token] = r.n
        sums.append(n)

    firsts, seconds = sums
    joined = _pair_blocks(tokens, seconds).join(counts, "pair", "left")
    joined = joined.select("pair", "block", "wide", "own", F.coalesce("count", F.lit(0)).alias("count"))
    scored = _totals(_gains(joined, firsts, seconds), int(seconds.sum()))
    return scored.withColumn("mean_log_score", F.when(F.col("n_tokens") > 0, F.col("log_score") / F.col("n_tokens")))


def score_corpus_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts every document; the folder of TOKENIZER_DIR holds the vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return score_documents(read_table(spark, tables_dir, "documents"), path)
