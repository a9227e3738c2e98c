"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Documents are tokenized where they lie; only lengths are packed. Each group of pieces is
packed on its own: a piece goes where the sum of the squared numbers of open sequences
per residual gap becomes smallest, which keeps all gaps available and so lets later
pieces fill sequences exactly. The sequences that a group leaves unfilled are packed
again as pieces, together with those of other groups.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoplens.llm.common import read_table
from shoplens.llm.worker_memory import drop_kept, kept_alone
from shoplens.session import materialize, rows_per_batch

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Words whose ids a task keeps at hand; the table starts anew when it is full.
CACHED_WORDS = 1_000_000
# Texts that a task gets at once; thousands of whole texts with their ids fill a worker's memory.
TEXTS_AT_ONCE = 1000
# Punctuation that never forms a token with letters; an apostrophe may.
EDGE_MARKS = ".,;:!?#$%&*|()\""
BYTE_SYMBOLS = ByteLevel(add_prefix_space=False, use_regex=False)
# Pieces packed together, and the part of a sequence below which it is packed again.
GROUP_PIECES = 8192
FULL_SHARE = 0.995


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words between blanks, as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across white space, nor letters with the
    punctuation around them, so a text's ids are those of its words' parts in a row. Plain
    lower-case words go straight to the vocabulary's merges; all else takes the whole way.
    """

    def __init__(self, path: str, most: int = CACHED_WORDS):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.letters: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        core = word.strip(EDGE_MARKS)
        # Lower case may add a mark that is no letter, as in "İ".
        if core.isalpha() and core.lower().isalpha() and (core.isascii() or (is_normalized("NFC", core) and "Σ" not in core)):
            before, _, after = word.partition(core)
            ids = (self[before] if before else b"") + self._letters(core.lower()) + (self[after] if after else b"")
        else:
            ids = _id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _letters(self, word: str) -> bytes:
        ids = self.letters.get(word)
        if ids is None:
            symbols = word if word.isascii() else BYTE_SYMBOLS.pre_tokenize_str(word)[0][0]
            ids = self.letters[word] = _id_bytes([t.id for t in self.tokenizer.model.tokenize(symbols)])
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
            self.letters.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@kept_alone
def word_ids(path: str, most: int = CACHED_WORDS) -> WordIds:
    """One table for each Python worker, kept from task to task."""
    return WordIds(path, most)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, with_ids: bool = False, cached_words: int = CACHED_WORDS) -> DataFrame:
    """The token ids of every document, each ended by END_ID, cut into pieces of a sequence's length at most.

    A null text is empty and gives its end id alone. Returns doc_id, piece, start, length,
    ids_crc32 and, if asked for, ids. The tokenizer file must be readable on every worker, which
    keeps the ids of up to `cached_words` words, about 200 bytes each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    if with_ids:
        schema = schema.append(pa.field("ids", pa.list_(pa.int32())))
    end, width = _id_bytes([END_ID]), 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path, cached_words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = known.encode(text.as_py() or "") + end
                for i in range(0, len(ids), width):
                    piece = ids[i : i + width]
                    row = (doc_id, i // width, i // 4, len(piece) // 4, zlib.crc32(piece))
                    rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, ddl)


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length, taken in the given order.

    open_[g] counts the open bins with gap g. Placing a length s in a bin of gap g changes
    the sum of squares by 2 * (open_[g - s] - open_[g]) + 2; a new bin counts as one of gap
    `capacity` of which none is open. A full bin counts nothing.
    """
    open_ = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bin_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n = 0
    for i, s in enumerate(lengths.tolist()):
        change = open_[: capacity + 1 - s] - open_[s:]
        change[0] = -open_[s] - 1  # fills the bin
        change[:-1][open_[s:-1] == 0] = len(lengths) + 1
        gap = int(change.argmin()) + s
        if gap == capacity:
            b, n = n, n + 1
        else:
            b = bins[gap].pop()
            open_[gap] -= 1
        bin_of[i], offset[i] = b, capacity - gap
        if gap > s:
            bins[gap - s].append(b)
            open_[gap - s] += 1
    return bin_of, offset


def _pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    # All texts are tokenized by now, and the workers need the room.
    drop_kept()
    # Long pieces first: short ones fill the gaps at the end.
    group = group.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
    bins, offset = sum_of_squares_packing(group["length"].to_numpy(), SEQUENCE_TOKENS)
    fill = np.bincount(bins, group["length"]).astype(np.int64)
    return pd.DataFrame({"item": group["item"], "bin": (key[0] << 32) + bins, "at": offset, "fill": fill[bins]})


def _packed(items: DataFrame, n: int) -> DataFrame:
    """Pack items (item, length) in groups: item, bin, at (its offset there) and fill (of the bin)."""
    group = F.pmod(F.xxhash64("item"), F.lit(n // GROUP_PIECES + 1)).alias("group")
    return items.select("item", "length", group).groupBy("group").applyInPandas(_pack_group, "item long, bin long, at long, fill long")


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Add sequence_id and offset to pieces of at most SEQUENCE_TOKENS tokens (`length`).

    Offsets within a sequence are gapless from 0. Repeated rows are packed one by one.
    """
    with rows_per_batch(pieces.sparkSession, TEXTS_AT_ONCE):
        pieces = materialize(pieces.withColumn("item", F.monotonically_increasing_id()))
    first = materialize(_packed(pieces, pieces.count()))
    loose = first.where(F.col("fill") < FULL_SHARE * SEQUENCE_TOKENS).where("at = 0")
    loose = materialize(loose.select(F.col("bin").alias("item"), F.col("fill").alias("length")))
    second = _packed(loose, loose.count()).select(F.col("item").alias("bin"), F.col("bin").alias("joint"), F.col("at").alias("shift"))
    placed = first.join(second, "bin", "left").select(
        "item",
        # Joint sequences are numbered below zero, apart from the others.
        F.coalesce(-F.col("joint") - 1, F.col("bin")).alias("sequence_id"),
        (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
    return pieces.join(placed, "item").drop("item")


def pack_documents_into_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences; the folder of TOKENIZER_DIR holds the vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(tokenized_pieces(read_table(spark, tables_dir, "documents"), path))
