"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents link when their sets of word shingles have a Jaccard similarity of at least
`percent`; by default shingles have four words and 85% is enough. Candidates come from
prefixes of the sets under one common order, rare shingles first. Rare shingles are keys on
their own; frequent ones only in combinations of two, for which the prefix is extended so far
that no similar pair can miss a common key. Candidates are verified on the whole sets.

Most sets are ruled out before that. A set that links with another shares nearly all its
shingles, so one that has too few shingles in common with all others together links with none.

Only what still decides something is compared. Each key has a centre, the one of its sets that
shares most with others, and each set is compared with the centre it shares most keys with.
Then come the pairs of a common key that are not connected yet. Where many sets hold the key,
these are found by how they differ from its centre: linked sets differ from it in much the
same shingles. So neither thousands of copies nor thousands of texts that are just not similar
enough cost a comparison for each pair.

Texts are hashed twice: once to find equal sets, then once for each different set, which is kept
for all later steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import lookup_join, read_table, row_key
from shoplens.llm.components import connected_components
from shoplens.llm.held_values import held_values
from shoplens.llm.shingles import mix, shingle_sets
from shoplens.llm.slots import in_slots, slot_table, slots_for
from shoplens.llm.worker_memory import drop_kept, free_unused
from shoplens.session import materialize, rows_per_batch

SHINGLE_WORDS = 4
PERCENT = 85
# Sets whose first prefixes hold a shingle, from which on it counts as frequent.
FREQUENT = 8
# Documents that hold a key, from which on its sets are told apart by their differences from its centre.
MANY = 16
# Ratio of neighbouring classes of the number of differences.
CLASS_RATIO = 1.3
# Documents of a batch that a task copies at a time.
COPIED_ROWS = 500
# Rows sent to a worker at once. Whole sets are wide, and several batches are in memory at a time.
BATCH_ROWS = 1000


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of `size` shares with any set it links with."""
    return -(-percent * size // 100)


def _set_id(shingles: np.ndarray) -> int:
    """A number for the whole set; equal sets have equal numbers."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles + places), dtype=np.uint64)]))[0].astype(np.int64))


def _read(batches: Iterator[pa.RecordBatch], only: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, a few at a time; `only` is a slot table of the row keys to take."""
    for batch in batches:
        for start in range(0, batch.num_rows, COPIED_ROWS):
            part = batch.slice(start, COPIED_ROWS)
            yield part if only is None else part.filter(pa.array(in_slots(only.value, part["row"].to_numpy())))


def _map_sets(
    docs: DataFrame,
    words: int,
    ddl: str,
    fields: dict[str, pa.DataType],
    rows_of: Callable[..., list[tuple]],
    only: Broadcast | None = None,
) -> DataFrame:
    """rows_of(doc_id, row, set) gives the output rows of each document; `only` is a slot table of the row keys to take."""
    schema = pa.schema(list(fields.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in _read(batches, only):
            ids, keys = batch["doc_id"].to_pylist(), batch["row"].to_pylist()
            sets = shingle_sets((t.as_py() for t in batch["text"]), words)
            rows = itertools.chain.from_iterable(map(rows_of, ids, keys, sets))
            while part := list(itertools.islice(rows, 2000)):
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
        free_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_key().alias("row")).mapInArrow(run, ddl)


def _sets(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    return (np.frombuffer(v.as_buffer(), np.uint64) for v in batch[column])


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The keys under which a set is a candidate, and how many rare ones a full prefix of these has (else 0).

    A linked set lacks at most `spare` of this set's shingles. The prefix takes rare shingles,
    then frequent ones in order of their hash. Frequent shingles fall into classes; two sets
    that share no two shingles of a class differ in all but one of its members, so a class of
    c members excludes c - 1. The prefix ends when more than `spare` are excluded.
    """
    n = len(shingles)
    spare = n - least_overlap(n, percent)
    rare = shingles[~frequent]
    if len(rare) > spare:
        return rare[: spare + 1], spare + 1
    common, keys = shingles[frequent], [rare]
    # The number of classes depends on the larger set of a pair; a set has keys for every scale that one can have.
    for scale in range(n.bit_length(), (100 * n // percent).bit_length() + 1):
        classes = np.uint64(max(1, (1 << scale) // 16))
        kind = mix(common + np.uint64(scale)) % classes
        _, first = np.unique(kind, return_index=True)
        excludes = np.ones(len(common), np.int64)
        excludes[first] = 0
        end = int(np.searchsorted(np.cumsum(excludes) + len(rare), spare + 1)) + 1
        order = np.argsort(kind[:end], kind="stable")
        members, kinds = common[:end][order], kind[:end][order]
        for gap in range(1, end):
            same = kinds[gap:] == kinds[:-gap]
            if not same.any():
                break
            a, b = members[:-gap][same], members[gap:][same]
            keys.append(mix(np.minimum(a, b) * np.uint64(3) + mix(np.maximum(a, b)) + np.uint64(scale)))
    return np.concatenate(keys), 0


def difference_keys(
    shingles: np.ndarray,
    centre: np.ndarray,
    is_frequent: Callable[[np.ndarray], np.ndarray],
    is_shared: Callable[[np.ndarray], np.ndarray],
    percent: int,
) -> tuple[bool, int, np.ndarray, np.ndarray]:
    """Whether a set links with a centre, the number of its differences from it, their keys and the place of each key's difference.

    Sets of n and m shingles link when they differ in at most h = (n + m) * (100 - percent) /
    (100 + percent). They differ from each other where their differences from the centre do.
    If they have none of these in common, both link with the centre. Else take the first common
    one, in an order with rare shingles first: a set with d differences, whose partner has e,
    has at most (h + d - e) / 2 others before it. Keys hold the classes of d and e. Shingles that
    no other set holds come first in the order and need no keys.
    """
    n, d = len(shingles), np.setxor1d(shingles, centre, assume_unique=True)
    linked = (100 + percent) * len(d) <= (100 - percent) * (n + len(centre))
    # Most other sets lack what only the centre has, so its shingles are frequent differences.
    lacking = np.isin(d, centre, assume_unique=True)
    alone = ~lacking & ~is_shared(d)
    d = d[np.argsort(np.where(alone, 0, 1 + (lacking | is_frequent(d))), kind="stable")]
    first = int(alone.sum())
    most = (100 - percent) * (n + 100 * n // percent) // (100 + percent)
    own, low, high = (int(np.log(max(1, x)) / np.log(CLASS_RATIO)) for x in (len(d), len(d) - most, len(d) + most))
    keys, places = [d[:0]], [np.zeros(0, np.int64)]
    for other in range(low, high + 1):
        # One less than the class starts with, against rounding.
        least = max(1, int(CLASS_RATIO**other) - 1, len(d) - most)
        pair = np.uint64(min(own, other) * 1000 + max(own, other))
        keys.append(mix(d[first : max(0, (most + len(d) - least) // 2 + 1)] + mix(np.array([pair]))))
        places.append(first + np.arange(len(keys[-1])))
    return linked, len(d), np.concatenate(keys), np.concatenate(places)


def _needed_keys(percent: int) -> Column:
    """Common keys that a linked pair (a, b) has at least, if both prefixes hold rare shingles only; else 1."""
    n, m, p, q = (F.col(x) for x in ("a_n", "b_n", "a_rare", "b_rare"))
    overlap = F.ceil((n + m) * percent / F.lit(100 + percent) - F.lit(1e-6))
    return F.when((p > 0) & (q > 0), F.greatest(F.lit(1), F.least(p - n + overlap, q - m + overlap))).otherwise(1)


def _table(values: DataFrame, column: str) -> Broadcast:
    """A slot table that fits the number of values, which must be materialized."""
    return slot_table(values, column, slots_for(values.count()))


def _is_in(table: Broadcast, column: str) -> Column:
    """Whether a slot table may hold the values of a column."""

    def found(values: pd.Series) -> pd.Series:
        return pd.Series(in_slots(table.value, values.to_numpy()))

    return F.pandas_udf(found, "boolean")(column)


def _with_sets(sets: DataFrame, pairs: DataFrame) -> tuple[DataFrame, list[Broadcast]]:
    """The pairs (a, b) with the sets x of a and y of b, and the tables that tell which sets these are.

    Sets are large, so each is sent only to where its pairs are compared. They are merged there, since
    a broadcast would look sets up and compare them in one task, which takes two Python workers.
    """
    tables, sides = [], []
    for name, shingles in (("a", "x"), ("b", "y")):
        tables.append(_table(materialize(pairs.select(name).distinct()), name))
        side = sets.where(_is_in(tables[-1], "node"))
        sides.append(side.select(F.col("node").alias(name), F.col("shingles").alias(shingles)))
    return lookup_join(sides[0], pairs, ["a"]).join(sides[1].hint("merge"), "b").select("a", "b", "x", "y"), tables


def _verified(sets: DataFrame, percent: int, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = materialize(pairs.select("a", "b"))
    if pairs.isEmpty():
        return pairs

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch, "x"), _sets(batch, "y"), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    compared, tables = _with_sets(sets, pairs)
    found = materialize(compared.mapInArrow(similar, "a long, b long"))
    _release(tables)
    return found


def _differences(sets: DataFrame, percent: int, pairs: DataFrame, frequent: list[Broadcast]) -> DataFrame:
    """For sets a with centres b: (a, b, linked, d, keys, places), the last four from difference_keys()."""
    ddl = "a long, b long, linked boolean, d long, keys array<long>, places array<long>"
    if pairs.isEmpty():
        return pairs.sparkSession.createDataFrame([], ddl)
    compared_sets = _table(materialize(pairs.select("a").distinct()), "a")
    own = materialize(sets.where(_is_in(compared_sets, "node")))
    shared = _table(_held(own, _size(own), 2, lambda shingles: shingles), "value")

    def is_shared(shingles: np.ndarray) -> np.ndarray:
        return in_slots(shared.value, shingles)

    def is_frequent(shingles: np.ndarray) -> np.ndarray:
        return np.any([in_slots(table.value, shingles) for table in frequent], axis=0)

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(_sets(batch, "x"), _sets(batch, "y"), strict=True):
                found.append(difference_keys(x, y, is_frequent, is_shared, percent))
            linked = pa.array([f[0] for f in found], pa.bool_())
            d = pa.array([f[1] for f in found], pa.int64())
            keys, places = (pa.array([f[i].view(np.int64) for f in found], pa.list_(pa.int64())) for i in (2, 3))
            names = ["a", "b", "linked", "d", "keys", "places"]
            yield pa.record_batch([batch["a"], batch["b"], linked, d, keys, places], names=names)

    compared, tables = _with_sets(sets, pairs)
    found = materialize(compared.mapInArrow(differ, ddl))
    _release([*tables, compared_sets, shared])
    return found


def _release(tables: list[Broadcast]) -> None:
    for table in tables:
        table.destroy()


def _held(sets: DataFrame, total: int, least: int, values_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(value, held) for the 64-bit values that values_of(set) gives for `least` sets or more, of about `total` values."""

    def values_in(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return map(values_of, _sets(batch, "shingles"))

    return held_values(sets.select("shingles"), total, least, values_in)


def _size(sets: DataFrame) -> int:
    """Shingles in all sets."""
    return (sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) // 8


def first_test(size: int, percent: int) -> int:
    """How many shingles of a set, lowest hashes first, are looked up to tell whether it may link; a third of them must be shared."""
    return min(size, 3 * (size - least_overlap(size, percent)) // 2 + 1)


def first_sent(size: int, percent: int) -> int:
    """How many shingles of a set, lowest hashes first, hold all that a linked set tests and shares with it.

    What a linked set tests, and the shingles that it lacks, come before. Their sum is highest
    for the smallest or the largest set that can link; two more make up for rounding.
    """
    smallest, largest = least_overlap(size, percent), 100 * size // percent
    return min(size, max(first_test(smallest, percent) + size - smallest, first_test(largest, percent)) + 2)


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """The sets (node, shingles) without most of those that cannot link with any other."""

    sent = _held(sets, _size(sets) * 2 // 5, 2, lambda shingles: shingles[: first_sent(len(shingles), percent)])
    shared = _table(sent, "value")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for shingles in _sets(batch, "shingles"):
                n, tested = len(shingles), first_test(len(shingles), percent)
                keep.append(int(in_slots(shared.value, shingles[:tested]).sum()) >= tested - (n - least_overlap(n, percent)))
            yield batch.filter(pa.array(keep, pa.bool_()))

    sets = materialize(sets.mapInArrow(test, "node long, shingles binary"))
    _release([shared])
    # A text with many copies may be there several times, and each pair with it would count as often.
    repeated = materialize(sets.groupBy("node").count().where("count > 1").select("node"))
    copies = _table(repeated, "node")
    sets = materialize(sets.where(~_is_in(copies, "node")).union(sets.where(_is_in(copies, "node")).dropDuplicates(["node"])))
    _release([copies])

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles.view(np.int64) for shingles in _sets(batch, "shingles")]
            columns = [batch["node"], pa.array(map(len, found), pa.int32()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["node", "n", "values"])

    # A set that links with one of m shingles shares enough shingles with sets of at most m.
    held = sets.mapInArrow(values, "node long, n int, values array<long>").select("node", "n", F.explode("values").alias("value"))
    by_size = Window.partitionBy("value").orderBy("n", "node")
    other = F.when(F.row_number().over(by_size) == 1, F.lead("n").over(by_size)).otherwise(F.first("n").over(by_size))
    held = held.select("node", "n", other.alias("m")).where(percent * F.col("m") <= 100 * F.col("n"))
    held = held.groupBy("node", "n", "m").agg(F.count("*").alias("common"))
    common = F.sum("common").over(Window.partitionBy("node").orderBy("m"))
    enough = (100 + percent) * F.col("common") >= percent * (F.col("n") + F.greatest("m", F.ceil(percent * F.col("n") / 100)))
    nodes = materialize(held.select("node", "n", "m", common.alias("common")).where(enough).select("node").distinct())
    linkable = _table(nodes, "node")
    sets = materialize(sets.where(_is_in(linkable, "node")))
    _release([linkable])
    return sets


def _index(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame, list[Broadcast]]:
    """Documents, sets, keys and frequent shingles.

    A row (doc_id, row, node, n) for each document; one (node, shingles) for each set that may link
    with others; one (node, n, rare, key, held, weight) for each key that sets share, with the
    number of sets that hold it and the sum of these numbers over the set's keys; slot tables of
    the frequent shingles.
    """
    fields = {"doc_id": pa.int64(), "row": pa.int64(), "node": pa.int64(), "n": pa.int64()}

    def measure(doc_id: int, row: int, shingles: np.ndarray) -> list[tuple]:
        return [(doc_id, row, _set_id(shingles) if len(shingles) else None, len(shingles))]

    rows = materialize(_map_sets(docs, words, "doc_id long, row long, node long, n long", fields, measure))
    # So small sets link with equal ones only.
    large = F.col("n") * (100 - percent) >= percent
    holders = materialize(rows.where(large).groupBy("node").agg(F.min("row").alias("row"), F.min("n").alias("n")))
    one_each = _table(holders, "row")
    fields = {"node": pa.int64(), "shingles": pa.binary()}

    def keep(_: int, __: int, shingles: np.ndarray) -> list[tuple]:
        return [(_set_id(shingles), shingles.tobytes())] if len(shingles) * (100 - percent) >= percent else []

    sets = _linkable(materialize(_map_sets(docs, words, "node long, shingles binary", fields, keep, one_each)), percent)
    _release([one_each])
    total = _size(sets) * (100 - percent) // 100

    def first_prefix(shingles: np.ndarray) -> int:
        return len(shingles) - least_overlap(len(shingles), percent) + 1

    first = _held(sets, total, FREQUENT, lambda shingles: shingles[: first_prefix(shingles)])
    seen = _table(first, "value")

    def rest(shingles: np.ndarray) -> np.ndarray:
        # Sets with many frequent shingles in their first prefix have more of them further on.
        end = first_prefix(shingles)
        return shingles[end:] if in_slots(seen.value, shingles[:end]).mean() >= 0.25 else shingles[:0]

    more = _table(_held(sets, total, FREQUENT, rest), "value")

    def keys_of(shingles: np.ndarray) -> tuple[np.ndarray, int]:
        keys, rare = prefix_keys(shingles, in_slots(seen.value, shingles) | in_slots(more.value, shingles), percent)
        return np.unique(keys), rare

    keys = _held(sets, total, 2, lambda shingles: keys_of(shingles)[0]).withColumnRenamed("value", "key")
    shared = _table(keys, "key")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rares, own = [], [], []
            for shingles in _sets(batch, "shingles"):
                found, rare = keys_of(shingles)
                n.append(len(shingles))
                rares.append(rare)
                own.append(found[in_slots(shared.value, found)].view(np.int64))
            columns = [batch["node"], pa.array(n, pa.int32()), pa.array(rares, pa.int32()), pa.array(own, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["node", "n", "rare", "keys"])

    members = sets.mapInArrow(entries, "node long, n int, rare int, keys array<long>")
    members = members.select("node", "n", "rare", F.explode("keys").alias("key")).join(keys, "key")
    members = members.dropDuplicates(["key", "node"]).withColumn("weight", F.sum("held").over(Window.partitionBy("node")))
    members = materialize(members)
    _release([shared])
    return rows, sets, members, [seen, more]


def _sides(name: str) -> list[Column]:
    return [F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("rare").alias(f"{name}_rare")]


def _near_sizes(percent: int) -> Column:
    return 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, row key, number n of shingles and component of every row; the component is null where n is 0."""
    rows, sets, members, frequent = _index(docs, words, percent)

    # First each set with that one, of the centres of its keys, with which it shares most.
    centres = members.groupBy("key").agg(F.max_by(F.struct(*_sides("b")), F.struct("weight", "node")).alias("centre"))
    centres = materialize(centres.select("key", "centre.*"))
    near = members.select("key", *_sides("a")).join(centres, "key").where((F.col("a") != F.col("b")) & _near_sizes(percent))
    near = near.groupBy("a", "a_n", "a_rare", "b", "b_n", "b_rare").agg(F.count("*").alias("common"))
    near = near.where(F.col("common") >= _needed_keys(percent)).groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))
    links = _verified(sets, percent, near)

    # Then the pairs under a common key that these links do not connect.
    groups = connected_components(links)
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed)
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = placed.join(split.select("key"), "key", "left_semi")

    def apart(sets: DataFrame, *more: str) -> DataFrame:
        a, b = (
            sets.select("key", *_sides(x), F.col("component").alias(f"{x}_in"), *[F.col(c).alias(f"{x}_{c}") for c in more])
            for x in ("a", "b")
        )
        return a.join(b, "key").where((F.col("a") < F.col("b")) & (F.col("a_in") != F.col("b_in")) & _near_sizes(percent))

    pairs = apart(open_.where(F.col("held") < MANY)).groupBy("a", "a_n", "a_rare", "b", "b_n", "b_rare").agg(F.count("*").alias("common"))
    pairs = pairs.where(F.col("common") >= _needed_keys(percent)).select("a", "b")

    crowded = open_.where(F.col("held") >= MANY).join(centres.select("key", "b"), "key")
    crowded = materialize(crowded.select(F.col("node").alias("a"), "b").distinct())
    differences = _differences(sets, percent, crowded, frequent)
    _release(frequent)
    nodes = placed.select("node", "n", "rare", "component").distinct()
    keys = differences.select(F.col("a").alias("node"), "b", "d", F.explode(F.arrays_zip("keys", "places")).alias("at"))
    keys = keys.select("node", "d", F.xxhash64("at.keys", "b").alias("key"), F.col("at.places").alias("place")).join(nodes, "node")
    # Before the first common difference all differ, and after it at least as many as one set has more.
    rest = F.abs((F.col("a_d") - F.col("a_place")) - (F.col("b_d") - F.col("b_place")))
    least = F.col("a_place") + F.col("b_place") + rest
    close = apart(keys, "d", "place").where((100 + percent) * least <= (100 - percent) * (F.col("a_n") + F.col("b_n")))
    more = _verified(sets, percent, pairs.union(close.select("a", "b")).distinct())
    more = more.union(differences.where("linked").select("a", "b"))
    groups = connected_components(links.union(more))

    placed = rows.join(groups, "node", "left").select("doc_id", "row", "n", F.coalesce("component", "node").alias("component"))
    return materialize(placed)


def link_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    Links join sets of shingles of `words` words that are similar to at least `percent`.
    Null, empty and blank texts have no shingles and are linked with nothing. Repeated rows and
    rows with equal sets belong together; a null doc_id does not count as the smallest.
    """
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        placed = _grouped(docs, words, percent)
    least = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of `docs`, with all its columns, for each group: one with the group's smallest doc_id.

    A row without an id stands for its group only if no row there has one. Documents without
    words are linked with nothing and all stay.
    """
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        placed = _grouped(docs, words, percent).where("n > 0")
    # Rows are told apart by id and text, so an id that holds two texts can lose one and keep the other.
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row")
    chosen = placed.groupBy("component").agg(first).select("row", F.lit(True).alias("chosen"))
    copies = placed.groupBy("row").agg(F.count("*").alias("copies")).join(chosen, "row", "left")
    # Most rows stand for themselves alone; the others go, or stay once if they are repeats of a chosen row.
    others = copies.where("chosen IS NULL OR copies > 1").select(F.col("row").alias("__row"), F.col("chosen").isNotNull().alias("__repeated"))
    others = materialize(others)
    marked = lookup_join(docs.withColumn("__row", row_key()), others, ["__row"], "left")
    kept = marked.where(F.col("__repeated").isNull())
    if not others.where("__repeated").isEmpty():
        kept = kept.union(marked.where("__repeated").dropDuplicates(["doc_id", "text"]))
    return kept.drop("__row", "__repeated")


def link_corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return link_documents(read_table(spark, tables_dir, "documents"))
