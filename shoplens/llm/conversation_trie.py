"""The tree of conversation beginnings, and what training on it saves over separate conversations.

Conversations of one family share their first turns. Every distinct beginning is a node.
Conversations are cut into segments, equal ones are counted together, and segments with one
beginning go to one shard, where a double-array trie gives the nodes and their sums. Nodes that
several shards may hold are open: their shares are merged afterwards, and sums pass up through
them in a number of turns that is logarithmic in their depth.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import lookup_join, read_table
from shoplens.llm.double_array import DoubleArray
from shoplens.session import materialize

FAMILY = 5
# A conversation takes between 0 and HEADS - 1 first turns from the first one of its family.
HEADS = 9
# Turns in a segment, and turns that a shard's trie holds on average.
SEGMENT_TURNS = 1 << 10
SHARD_TURNS = 1 << 16
# Ids per string in which the members that end at a node are listed.
ID_RANGE = 1 << 12

KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
_LONGS = np.dtype(np.int64)


def _below(node: bytes, turn: bytes) -> bytes:
    """The key of the node that follows `node` by `turn`."""
    return hashlib.blake2b(node + turn, digest_size=KEY_BYTES).digest()


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Keys and sizes of turns, in order within partitions, with the first conversation of a family in front."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES))
    conv = F.col("conv_id").cast("long")
    rows = conversations.where("conv_id IS NOT NULL").select(
        (conv - conv % FAMILY).alias("family"),
        conv.alias("conv"),
        (F.crc32(conv.cast("string").cast("binary")) % HEADS).cast("int").alias("head"),
        digest.alias("turn"),
        F.octet_length(text).cast("long").alias("size"),
        F.col("turn").alias("place"),
        role.alias("role"),
        F.left(text, F.lit(32)).alias("opening"),
    )
    order = ["family", F.col("conv") != F.col("family"), "conv", F.asc_nulls_first("place"), "role", "opening", "turn"]
    return rows.repartition("family").sortWithinPartitions(*order).select("family", "conv", "head", "turn", "size")


def _rebuilt(rows: Iterable[tuple]) -> Iterator[tuple[int, Iterator[tuple[bytes, int]]]]:
    """Each conversation with its turns, the first ones taken from the first conversation of the family."""
    for family, members in itertools.groupby(rows, key=lambda r: r[0]):
        lead: list[tuple[bytes, int]] = []
        for (conv, head), own in itertools.groupby(members, key=lambda r: r[1:3]):
            turns = ((turn, size) for *_, turn, size in own)
            if conv == family:
                lead = list(itertools.islice(turns, HEADS - 1))
                yield conv, itertools.chain(lead, turns)
            else:
                yield conv, itertools.chain(lead[:head], itertools.islice(turns, head, None))


SEGMENT = "conv long, top binary, depth long, turns binary, sizes binary, last boolean, end binary"


def _segments(conversations: DataFrame, length: int) -> DataFrame:
    """Segments of the rebuilt conversations: the node `top` above, its depth, and the turns down to the node `end`."""
    names = [field.split()[0] for field in SEGMENT.split(", ")]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.bool_(), pa.binary()]

    def cut(conv: int, turns: Iterator[tuple[bytes, int]]) -> Iterator[tuple]:
        top, depth, part = ROOT, 0, list(itertools.islice(turns, length))
        while True:
            rest = list(itertools.islice(turns, length))
            end = top
            for turn, _ in part:
                end = _below(end, turn)
            sizes = np.array([size for _, size in part], _LONGS).tobytes()
            yield conv, top, depth, b"".join(turn for turn, _ in part), sizes, not rest, end
            if not rest:
                return
            top, depth, part = end, depth + len(part), rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        found = itertools.chain.from_iterable(cut(conv, turns) for conv, turns in _rebuilt(rows))
        while part := list(itertools.islice(found, 2000)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)

    return _ordered_turns(conversations).mapInArrow(run, SEGMENT)


def _distinct_segments(segments: DataFrame) -> DataFrame:
    """Equal segments once: their number n, smallest conversation, and a hash of the ids of those that end there."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("last"), F.col("conv")))), lambda c: c.cast("string")), ",")
    # Very many may be equal, so their ids are joined by ranges first, and the ranges hashed in a row.
    ranges = segments.groupBy("end", "last", F.floor(F.col("conv") / ID_RANGE).alias("range")).agg(
        F.any_value(F.struct("top", "depth", "turns", "sizes")).alias("segment"),
        F.count("*").alias("n"),
        F.min("conv").alias("conv"),
        ids.alias("ids"),
    )
    ranges = ranges.select("end", "last", "segment.*", "n", "conv", "ids", "range")
    names = ["end", "last", "top", "depth", "turns", "sizes", "n", "conv", "ends"]
    types = [pa.binary(), pa.bool_(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def joined(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, equal in itertools.groupby(rows, key=lambda r: r[:2]):
            first = next(equal)
            n, ends = first[6], hashlib.sha256(first[8].encode())
            for other in equal:
                n += other[6]
                ends.update(b"," + other[8].encode())
            yield *first[:6], n, first[7], ends.hexdigest() if first[1] else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = joined(itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches))
        while part := list(itertools.islice(found, 2000)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)

    schema = "end binary, last boolean, top binary, depth long, turns binary, sizes binary, n long, conv long, ends string"
    return ranges.repartition("end").sortWithinPartitions("end", "last", "range").mapInArrow(run, schema)


def _sharded(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Add the shard of each segment and `open`, the number of its first turns whose nodes other shards may hold.

    A shard takes all segments with one beginning. Beginnings with too many turns below are
    split by longer ones, of twice the length each time.
    """
    length = (F.length("turns") / KEY_BYTES).cast("long")
    segments = segments.withColumn("length", length)
    total = segments.agg(F.sum("length")).first()[0] or 0
    shards = int(total // shard_turns) + 1

    def beginning(turns: int | Column) -> Column:
        return F.xxhash64("top", F.substring("turns", F.lit(1), F.lit(KEY_BYTES) * turns))

    first = segments.withColumn("start", beginning(F.lit(1)))
    heavy = materialize(first.groupBy("start").agg(F.sum("length").alias("below")).where(F.col("below") > shard_turns).select("start"))
    doubled = segments.withColumn("heavy", F.lit(0))
    if not heavy.isEmpty():
        lengths = F.filter(F.array(*[F.lit(1 << i) for i in range(32)]), lambda n: n <= F.col("length"))
        tried = lookup_join(first, heavy, ["start"]).select("end", "last", "top", "turns", "length", F.explode(lengths).alias("taken"))
        tried = materialize(tried.select("end", "last", "length", beginning(F.col("taken")).alias("start")))
        heavy = materialize(tried.groupBy("start").agg(F.sum("length").alias("below")).where(F.col("below") > shard_turns).select("start"))
        found = materialize(lookup_join(tried, heavy, ["start"]).groupBy("end", "last").agg(F.count("*").cast("int").alias("heavy")))
        doubled = lookup_join(segments, found, ["end", "last"], "left").na.fill(0, ["heavy"])
    split = F.pow(F.lit(2), F.col("heavy")).cast("long")
    shared = F.when(split <= F.col("length"), split - 1).otherwise(F.col("length"))
    return doubled.select(
        "top", "depth", "turns", "sizes", "n", "conv", "ends",
        # Other shards hold what follows a segment that isn't the last, so its nodes are open too.
        F.when(F.col("last"), shared).otherwise(F.col("length")).alias("open"),
        F.pmod(beginning(F.least(split, "length")), F.lit(shards)).alias("shard"),
    )


NODE = (
    "node binary, parent binary, depth long, conv long, n long, size long, children long, leaves long, saved long, "
    "ends string, open boolean, parent_conv long"
)


def _trie_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard, from the segments that it holds.

    Sums of open nodes take in only what is closed below them.
    """
    tops, turns = rows["top"].to_pylist(), rows["turns"].to_pylist()
    sizes = [np.frombuffer(s, _LONGS) for s in rows["sizes"].to_pylist()]
    numbers: dict[tuple[bool, bytes], int] = {}
    sequences = [
        [numbers.setdefault((False, top), len(numbers) + 1)]
        + [numbers.setdefault((True, keys[i : i + KEY_BYTES]), len(numbers) + 1) for i in range(0, len(keys), KEY_BYTES)]
        for top, keys in zip(tops, turns, strict=True)
    ]
    trie = DoubleArray(sequences)
    cells = len(trie.check)
    n, conv, size, depth, children, leaves, saved = (np.zeros(cells, np.int64) for _ in range(7))
    conv[:] = np.iinfo(np.int64).max
    open_ = np.zeros(cells, bool)
    keys: dict[int, bytes] = {}
    ends: dict[int, str | None] = {}
    row_n, row_conv, row_depth, row_open = (rows[c].to_numpy() for c in ("n", "conv", "depth", "open"))
    row_ends = rows["ends"].to_pylist()
    lengths = np.array([len(s) for s in sequences])
    active, at, levels = np.arange(len(sequences)), np.zeros(len(sequences), np.int64), []
    for level in range(int(lengths.max())):
        more = lengths[active] > level
        active, at = active[more], at[more]
        at = trie.walk(at, np.array([sequences[r][level] for r in active.tolist()]))
        # Members of a node are counted above it, except for the root of all.
        counted = slice(None) if level else row_depth[active] == 0
        np.add.at(n, at[counted], row_n[active[counted]])
        np.minimum.at(conv, at[counted], row_conv[active[counted]])
        open_[at[level <= row_open[active]]] = True
        nodes, sample = np.unique(at, return_index=True)
        levels.append(nodes)
        depth[nodes] = row_depth[active[sample]] + level
        for cell, r in zip(nodes.tolist(), active[sample].tolist(), strict=True):
            if level:
                keys[cell] = _below(keys[int(trie.check[cell])], turns[r][KEY_BYTES * (level - 1) : KEY_BYTES * level])
                size[cell] = sizes[r][level - 1]
            else:
                keys[cell] = tops[r]
        done = lengths[active] == level + 1
        ends |= {c: e for c, r in zip(at[done].tolist(), active[done].tolist(), strict=True) if (e := row_ends[r]) is not None}
    for nodes in reversed(levels):
        closed = nodes[~open_[nodes]]
        leaves[closed] += children[closed] == 0
        saved[closed] += (n[closed] - 1) * size[closed]
        for sums, add in ((children, 1), (leaves, leaves[closed]), (saved, saved[closed])):
            np.add.at(sums, trie.check[closed], add)
    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    lower, known = parents != 0, (parents != 0) & ~open_[parents]
    columns = [
        pa.array([keys[c] for c in nodes.tolist()], pa.binary()),
        pa.array([keys[p] if p else None for p in parents.tolist()], pa.binary()),
        pa.array(depth[nodes]),
        pa.array(conv[nodes], mask=n[nodes] == 0),
        pa.array(n[nodes]),
        pa.array(size[nodes], mask=~lower),
        *(pa.array(a[nodes]) for a in (children, leaves, saved)),
        pa.array([ends.get(c) for c in nodes.tolist()], pa.string()),
        pa.array(open_[nodes]),
        pa.array(conv[parents], mask=~known),
    ]
    return pa.table(columns, names=[field.split()[0] for field in NODE.split(", ")])


def _merged(shares: DataFrame) -> DataFrame:
    """Open nodes with the shares of all shards merged and the sums of open nodes below taken in."""
    sums = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    tops = [F.max(c).alias(c) for c in ("parent", "depth", "size", "ends")]
    nodes = shares.groupBy("node").agg(F.min("conv").alias("conv"), *sums, *tops)
    below = shares.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count_distinct("node").alias("more"))
    nodes = nodes.join(below, "node", "left").withColumn("children", F.col("children") + F.coalesce("more", F.lit(0))).drop("more")
    nodes = materialize(
        nodes.withColumn("leaves", F.col("leaves") + (F.col("children") == 0).cast("long")).withColumn(
            "saved", F.col("saved") + (F.col("n") - 1) * F.coalesce("size", F.lit(0))
        )
    )
    # After k turns a node's sums reach down 2^k levels and `up` is the node as many levels above.
    tree = nodes.select("node", F.col("parent").alias("up"), "leaves", "saved")
    while not tree.where("up IS NOT NULL").isEmpty():
        more = tree.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        above = tree.select(F.col("node").alias("up"), F.col("up").alias("next"))
        tree = tree.join(more, "node", "left").join(above, "up", "left")
        total = [(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("leaves", "l"), ("saved", "s"))]
        tree = materialize(tree.select("node", F.col("next").alias("up"), *total))
    return materialize(nodes.drop("leaves", "saved").join(tree.drop("up"), "node"))


def prefix_tree(conversations: DataFrame, segment_turns: int = SEGMENT_TURNS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning (node) of the rebuilt conversations, from the empty one down.

    Turns are ordered by number, null first; equal numbers by role, then by the opening and a
    hash of the text. A null role or text counts as empty. Rows without conv_id are left out,
    repeated rows are repeated turns, and an empty table gives no nodes. A conversation takes its
    first turns from the first one of its family of five; how many depends on its id.

    Each node is named by its smallest conversation and its depth. saved_tokens counts the bytes
    that need not be read again when shared turns are processed once.
    """
    segments = materialize(_distinct_segments(_segments(conversations, segment_turns)))
    nodes = materialize(_sharded(segments, shard_turns).groupBy("shard").applyInArrow(_trie_nodes, NODE))
    merged = _merged(nodes.where("open"))
    columns = ["parent", "depth", "conv", "n", "children", "leaves", "saved", "ends", "parent_conv"]
    every = nodes.where("NOT open").select(*columns).union(merged.withColumn("parent_conv", F.lit(None).cast("long")).select(*columns))
    # Only the parents that are open are still unknown.
    every = every.withColumn("parent", F.when(F.col("parent_conv").isNull(), F.col("parent")))
    named = lookup_join(every, merged.select(F.col("node").alias("parent"), F.col("conv").alias("above")), ["parent"], "left")
    return named.select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.coalesce("parent_conv", "above").alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def corpus_prefix_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of beginnings of all conversations."""
    return prefix_tree(read_table(spark, tables_dir, "conversations"))
