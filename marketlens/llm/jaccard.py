"""Groups of documents whose sets of word shingles nearly agree, found exactly.

Distance is one minus the Jaccard similarity, which obeys the triangle
inequality. Unrelated documents are all at distance one from each other, so no
pivot could part them. A first step therefore parts them by pigeonhole: sets are
cut by hash range into more parts than a close pair can differ in, so close sets
agree on some part. Sets that are connected by equal parts form a region.

A region is parted around pivots. Each document belongs to its nearest pivot,
and also to every pivot that is at most twice the joining distance further away;
by the triangle inequality, close documents then meet at a pivot. Regions are parted
again until they are small, and small ones are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored
from .text import NOT_SPACE, Words, mixed, text_slices

# Set sizes at which a new number of parts begins.
_LEVELS = [1]
while _LEVELS[-1] < 1 << 40:
    _LEVELS.append(max(_LEVELS[-1] + 1, _LEVELS[-1] * 3 // 2))
_LEVELS = np.array(_LEVELS)
_PIVOTS = 8
_SMALL = 32


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of hashes, given in ascending order; sets at least ``percent`` similar have one in common.

    Two such sets differ in at most (100 - percent) / percent of the smaller one's
    size. The number of parts follows from that size, so a set takes keys for each
    level of sizes that a smaller partner may have. A few parts more than needed
    make up for parts without any shingle, whose keys would bring all sets together.
    """
    size, found = len(shingles), []
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    first, last = np.searchsorted(_LEVELS, [-(-size * percent // 100), size], side="right") - 1
    for level in range(first, last + 1):
        differing = int(_LEVELS[level + 1] - 1) * (100 - percent) // percent
        parts = differing + 3 + differing // 64 if differing else 1
        edges = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
        edges = np.concatenate([[0], edges, [size]])
        filled = edges[1:] > edges[:-1]
        if filled.sum() <= differing:
            filled[:] = True
        names = np.arange(parts, dtype=np.uint64) + np.uint64(level << 48)
        found.append(mixed(sums[edges[1:]] - sums[edges[:-1]] + mixed(names))[filled])
    return np.concatenate(found)


def _shingle_sets(batch: pa.RecordBatch, column: str, shingle: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows with each text's distinct shingle hashes, in ascending order."""
    for rows, data, offsets in text_slices(batch, column):
        words = Words(data, offsets, NOT_SPACE)
        hashes = words.hashes()
        starts, windows = words.windows(hashes, shingle)
        at = np.searchsorted(starts, words.first)
        whole = words.ranges(hashes, words.first[:-1], words.first[1:])
        yield rows, [np.unique(windows[at[k]:at[k + 1]]) if n >= shingle else whole[k:k + 1] if n else windows[:0] for k, n in enumerate(words.counts)]


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mixed(mixed(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _document_sets(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Size and hash of each text's shingle set, and the set's keys where a task meets it first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for rows, sets in _shingle_sets(batch, "text", shingle):
                ids = [_set_id(s) if len(s) else None for s in sets]
                keys = []
                for name, shingles in zip(ids, sets):
                    keys.append(None if name is None or name in seen else part_keys(shingles, percent).view(np.int64))
                    seen.add(name)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                                                  pa.array(keys, pa.list_(pa.int64()))], names=["id", "text_hash", "n_shingles", "set", "keys"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text_hash", "text").mapInArrow(run, f"id {kind}, text_hash long, n_shingles long, set long, keys array<long>")


def _chained(keyed: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets with the same key.

    Rows are sorted over all tasks and each is linked to the one before it, so a
    key may have any number of sets. The rows at the ends of tasks, two for each, are linked afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            key, name = (c.to_numpy() for c in batch.columns)
            if last is None:
                yield pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([name[0]]), pa.array([None], pa.int64())], names=["key", "a", "b"])
            else:
                key, name = np.append(last[0], key), np.append(last[1], name)
            links = np.unique(np.stack([name[:-1], name[1:]])[:, (key[1:] == key[:-1]) & (name[1:] != name[:-1])], axis=1)
            yield pa.RecordBatch.from_arrays([pa.nulls(links.shape[1], pa.int64()), pa.array(links[0]), pa.array(links[1])], names=["key", "a", "b"])
            last = key[-1:], name[-1:]
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array(last[0]), pa.array(last[1]), pa.array([None], pa.int64())], names=["key", "a", "b"])

    laid = keyed.repartitionByRange("key", "set").sortWithinPartitions("key", "set")
    found = stored(laid.mapInArrow(run, "key long, a long, b long"), "links")
    borders = found.where("b is null")
    least = borders.groupBy("key").agg(F.min("a").alias("b"))
    return found.where("b is not null").select("a", "b").union(borders.select("key", "a").join(least, "key").select("a", "b")).where("a != b").distinct()


class _Region:
    """Shingle sets side by side: which shingles each holds, as small numbers."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, names: np.ndarray):
        self.tokens, self.sizes, self.names = tokens, sizes, names
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)

    def part(self, members: np.ndarray) -> _Region:
        return _Region(self.tokens[np.repeat(members, self.sizes)], self.sizes[members], self.names[members])

    def shared(self, tokens: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """How many of the given tokens each set holds."""
        flags[tokens] = 1
        counts = np.add.reduceat(flags[self.tokens], self.starts, dtype=np.int64)
        flags[tokens] = 0
        return counts

    def own(self, k: int) -> np.ndarray:
        return self.tokens[self.starts[k]:self.starts[k] + self.sizes[k]]


def region_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the places of sets that are at least ``percent`` similar, enough to connect all such sets."""
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    flags = np.zeros(len(numbers) + 1, dtype=np.uint8)
    group, links = np.arange(len(sets)), []
    reach = 2 * (1 - percent / 100) + 1e-9

    def link(names: np.ndarray, to: int) -> None:
        for name in names.tolist():
            if group[name] != group[to]:
                links.append((name, to))
                group[group == group[name]] = group[to]

    def compare(region: _Region, k: int) -> np.ndarray:
        common = region.shared(region.own(k), flags)
        union = region.sizes + region.sizes[k] - common
        link(region.names[100 * common >= percent * union], region.names[k])
        return 1 - common / union

    def join(region: _Region) -> None:
        count = len(region.names)
        if count > _SMALL:
            distance = np.stack([compare(region, k) for k in range(0, count, -(-count // _PIVOTS))], axis=1)
            inside = distance <= distance.min(axis=1, keepdims=True) + reach
            if inside.sum() <= 2 * count and inside.sum(axis=0).max() < count:
                for cell in inside.T:
                    join(region.part(cell))
                return
        for k in range(count):  # small, or too close together to be parted
            if (group[region.names] != group[region.names[k]]).any():
                compare(region, k)

    join(_Region(numbers, np.array([len(s) for s in sets]), np.arange(len(sets))))
    return links


_MEMBER = "region long, set long, n long, shingles binary"


def _members(documents: DataFrame, shingle: int) -> DataFrame:
    """The shingles of texts whose set and region are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _shingle_sets(batch, "text", shingle):
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], names=["region", "set", "n", "shingles"])

    return documents.select("region", "set", "text").mapInArrow(run, _MEMBER)


def _cells(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Each row's pivots: those it is close to, and those in whose cells it belongs."""
    pivots = {name: np.frombuffer(s, dtype=np.uint64) for name, s in zip(right["set"].to_pylist(), right["shingles"].to_pylist())}
    names, cells, links = np.array(list(pivots), dtype=np.int64), [], []
    for size, shingles in zip(left["n"].to_pylist(), left["shingles"].to_pylist()):
        own = np.frombuffer(shingles, dtype=np.uint64)
        common = np.array([np.isin(own, p, assume_unique=True).sum() for p in pivots.values()], dtype=np.int64)
        union = np.array([size + len(p) for p in pivots.values()], dtype=np.int64) - common
        distance = 1 - common / np.maximum(union, 1)
        # without any pivot, the region stays one cell
        cells.append(names[distance <= distance.min() + 2 * (1 - percent / 100) + 1e-9].tolist() if len(names) else [0])
        links.append(names[100 * common >= percent * union].tolist())
    kind = pa.list_(pa.int64())
    return left.select(["region", "set", "n", "shingles"]).append_column("cells", pa.array(cells, kind)).append_column("near", pa.array(links, kind))


def _part(large: DataFrame, limit: int, percent: int, turn: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parts large regions around pivots: the links found, the smaller regions, and the blocks of regions that can't be parted.

    ``large`` has its region's ``total`` of shingles and its ``count`` of sets.
    Where the cells would be nearly as large as the region, its sets all lie close
    together. They are dealt into blocks instead, and each two blocks are compared.
    """
    tasks = F.floor(F.col("total") / limit).cast("long") + 1
    rows = large.withColumn("salt", F.pmod(F.xxhash64("set"), tasks))
    pivots = stored(large.where(F.pmod(F.xxhash64("set", F.lit(turn)), F.col("count")) < _PIVOTS), "pivots")
    pivots = pivots.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)))
    placed = stored(rows.groupBy("region", "salt").cogroup(pivots.groupBy("region", "salt")).applyInArrow(
        lambda left, right: _cells(left, right, percent), _MEMBER + ", cells array<long>, near array<long>"), "cells")
    sizes = placed.select("region", "n", F.explode("cells").alias("cell")).groupBy("region", "cell").agg(F.sum("n").alias("n"))
    parted = (large.select("region", "total").distinct().join(sizes, "region").groupBy("region", "total").agg(F.sum("n").alias("all"), F.max("n").alias("most"))
              .select("region", "total", ((F.col("all") <= 2 * F.col("total")) & (F.col("most") <= 0.8 * F.col("total"))).alias("parted")))
    placed = placed.join(stored(parted, "parted"), "region")
    member = ["region", "set", "n", "shingles"]
    smaller = placed.where("parted").withColumn("cell", F.explode("cells")).withColumn("region", F.xxhash64("region", "cell")).select(member)
    blocks = F.ceil(2 * F.col("total") / limit).cast("long")
    block = placed.where("not parted").withColumn("block", F.pmod(F.xxhash64("set", F.lit("block")), blocks))
    block = block.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = block.withColumn("region", F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))).select(member)
    return placed.select(F.col("set").alias("a"), F.explode("near").alias("b")), smaller, pairs


def _compared(regions: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the close sets of each region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, held = None, {}

        def links() -> pa.RecordBatch:
            names = list(held)
            found = region_links(list(held.values()), percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[link[k]] for link in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for number, name, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if number != region:
                    if len(held) > 1:
                        yield links()
                    region, held = number, {}
                held[name] = np.frombuffer(shingles, dtype=np.uint64)
        yield links()

    laid = regions.repartition("region").sortWithinPartitions("region")
    return laid.select("region", "set", "shingles").mapInArrow(run, "a long, b long")


def close_sets(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links that connect all sets of a region that are at least ``percent`` similar.

    A task compares regions of up to ``limit`` shingles; larger ones are parted first.
    """
    found, small, turn = [], [], 0
    while True:
        sizes = stored(members.groupBy("region").agg(F.sum("n").alias("total"), F.count("*").alias("count")).where((F.col("total") > limit) & (F.col("count") > 2)), "large")
        if sizes.isEmpty():
            break
        small.append(members.join(sizes, "region", "left_anti"))
        links, members, blocks = _part(members.join(sizes, "region"), limit, percent, turn)
        found.append(links)
        small.append(blocks)
        turn += 1
    return reduce(DataFrame.union, [*found, _compared(reduce(DataFrame.union, [*small, members]), percent)])


def jaccard_groups(documents: DataFrame, shingle: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text", limit: int = 1 << 20) -> DataFrame:
    """Each document's number of distinct word shingles and its group, as (key, n_shingles, component_id).

    Words are parted by ASCII white space, and A-Z count as lower case. A text of
    fewer words than a shingle is one shingle. Two documents link when their sets have
    at least ``percent`` (75 or more) of their union in common; a group holds all that links
    reach, and its id is its smallest key. A null, empty or blank text has no
    shingles and forms a group of its own. Rows with a repeated key stay apart, and
    a row without a key links like others.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sets = stored(_document_sets(rows, shingle, percent), "sets")
    regions = connected_components(_chained(sets.select(F.explode("keys").alias("key"), "set")))
    first = sets.where("set is not null").groupBy("set").agg(F.min(F.struct("text_hash", "id")).alias("row"))
    wanted = first.join(regions, F.col("set") == F.col("node")).select("set", F.col("component").alias("region"), "row.text_hash", F.col("row.id").alias("row_id"))
    texts = rows.join(wanted, (rows.text_hash == wanted.text_hash) & rows.id.eqNullSafe(wanted.row_id))
    linked = connected_components(close_sets(stored(_members(texts, shingle), "members"), percent, limit))
    nodes = first.select("set", F.col("row.id").alias("id")).join(linked, F.col("set") == F.col("node"), "left").select("set", F.coalesce("component", "set").alias("component"))
    by_set = sets.groupBy("set").agg(F.min("id").alias("id")).join(nodes, "set")
    least = by_set.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = by_set.join(least, "component").select("set", "component_id")
    return sets.join(labels, "set", "left").select(F.col("id").alias(key), "n_shingles", F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
