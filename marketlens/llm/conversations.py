"""A trie of conversation beginnings, with what each shared beginning saves.

A node is a distinct sequence of first turns. Subtree totals flow from the
leaves to the root by time-forward processing: nodes are sorted by falling
depth, and each passes its totals to its parent through a priority queue that
gives them back when the parent's turn comes. Subtrees are dealt over tasks and
processed side by side; the few nodes above them follow in one task.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids listed in one row: those of a range this wide.
_ID_RANGE = 4096


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    Beyond that, all are written in order to an unnamed file of the worker, which
    vanishes with it, and merged back as they are taken.
    """

    def __init__(self, limit: int = 1 << 18):
        self.limit, self.heap, self.runs, self.spills = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for each in sorted(self.heap):
                pickle.dump(each, file)
            file.seek(0)
            heapq.heappush(self.runs, (pickle.load(file), self.spills, len(self.heap) - 1, file))
            self.heap, self.spills = [], self.spills + 1

    def _least(self) -> tuple | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def take(self, key: tuple) -> Iterator[tuple]:
        """Removes and yields the items that start with ``key``, if these are the least."""
        while (item := self._least()) is not None and item[:len(key)] == key:
            if self.heap and item is self.heap[0]:
                heapq.heappop(self.heap)
            else:
                _, number, left, file = self.runs[0]
                if left:
                    heapq.heapreplace(self.runs, (pickle.load(file), number, left - 1, file))
                else:
                    heapq.heappop(self.runs)
            yield item


_TOTALS = "a long, b long, n_children long, n_leaves long, saved_tokens long"


def _pass_upwards(nodes: DataFrame, queue_limit: int) -> DataFrame:
    """Subtree totals of nodes whose tasks hold whole subtrees, sorted by falling depth, then ``a`` and ``b``.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in with what subtrees outside have passed on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queue_limit)
        for batch in batches:
            out = []
            for a, b, up_a, up_b, depth, top, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                for *_, more_leaves, more_saved in queue.take((-depth, a, b)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                out.append((a, b, children, leaves, saved))
                if not top:
                    queue.push((1 - depth, up_a, up_b, leaves, saved))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5,
                                             names=["a", "b", "n_children", "n_leaves", "saved_tokens"])

    return nodes.select("a", "b", "up_a", "up_b", "depth", "top", "n_children", "n_leaves", "saved_tokens").mapInArrow(run, _TOTALS)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation ids that end at each node, joined by commas.

    Ids are listed by ranges first, so that a node where very many end is only a stream of short lists in the last step.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lists = ends.groupBy("a", "b", F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("abs", d)) for d in done], schema=_DIGESTS)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip("abs", (*node, digest.hexdigest())))], schema=_DIGESTS)

    laid = lists.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids")
    return laid.mapInArrow(run, "a long, b long, s string").withColumnRenamed("s", "ends_sha256")


_DIGESTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("s", pa.string())])


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn with its node: a 128-bit hash (a, b) of the turns up to it, and that of the node above (up_a, up_b)."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    text = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = text.withColumn("depth", F.row_number().over(by_turn).cast("long"))
    tagged = placed.select("*", *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"own_{c}") for seed, c in ((1, "a"), (2, "b"))])
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    nodes = tagged.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), "own_a", "own_b",
                          *[F.bit_xor(f"own_{c}").over(so_far).alias(c) for c in "ab"], F.lead("depth").over(by_turn).isNull().alias("last"))
    return nodes.select("conv_id", "depth", "words", "last", "a", "b", *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtrees_per_task: int = 4, queue_limit: int = 1 << 18) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn``, nulls first,
    then by role and text; a null role or text counts as empty, and turns without a
    conv_id are left out. ``conversations`` has the conv_id of all conversations, and is needed
    where some have no turns. Without any conversation the result is empty.

    Columns: conv_id, the smallest conversation that starts so; depth, its turns;
    parent_conv_id; n_convs; n_children; n_leaves, the childless nodes of the
    subtree; saved_tokens, the words that needn't be read again in the subtree when
    each node is read once; ends_sha256, a digest of the conversations that end here.
    """
    paths = stored(_paths(turns), "turns")
    ids = paths.select("conv_id") if conversations is None else paths.select("conv_id").union(conversations.select("conv_id").where("conv_id is not null"))
    ids = stored(ids.distinct(), "conversations")
    every, least = ids.agg(F.count("*"), F.min("conv_id")).first()
    counted = paths.groupBy("a", "b").agg(F.count("*").alias("n_convs"))

    # nodes that more conversations share than a task's part stay above the subtrees: a few at each depth for every task
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = every // (subtrees_per_task * tasks) + 1
    above = stored(counted.where(F.col("n_convs") > share).select("a", "b", F.lit(True).alias("above")), "above")
    first_below = F.min(F.when(F.col("above").isNull(), F.struct("depth", "a", "b"))).over(Window.partitionBy("conv_id"))
    rooted = paths.join(above, ["a", "b"], "left").withColumn("root", first_below)
    same = [F.min(c).alias(c) for c in ("up_a", "up_b", "depth", "words", "above", "root")]
    nodes = stored(rooted.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same), "nodes")
    none = F.lit(0).cast("long")
    trunk = nodes.sparkSession.createDataFrame([(0, 0, least, every)] if every else [], "a long, b long, conv_id long, n_convs long").select(
        "a", "b", none.alias("up_a"), none.alias("up_b"), none.alias("depth"), none.alias("words"), "conv_id", "n_convs")
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")

    below = nodes.where("above is null").select("*", (F.col("depth") == F.col("root.depth")).alias("top"), none.alias("n_children"), none.alias("n_leaves"), own)
    below = below.repartition("root.a", "root.b").sortWithinPartitions(F.desc("depth"), "a", "b")
    low = stored(_pass_upwards(below, queue_limit), "subtrees")
    roots = nodes.where("above is null and depth = root.depth").select("a", "b", "up_a", "up_b").join(low, ["a", "b"])
    passed = roots.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("passed"))
    columns = ["a", "b", "up_a", "up_b", "depth", "words", "conv_id", "n_convs"]
    upper = nodes.where("above").select(columns).union(trunk.select(columns)).join(passed, ["a", "b"], "left")
    upper = upper.select("a", "b", "up_a", "up_b", "depth", (F.col("depth") == 0).alias("top"), F.coalesce("n_children", none).alias("n_children"),
                         F.coalesce("n_leaves", none).alias("n_leaves"), (own + F.coalesce("passed", none)).alias("saved_tokens"))
    high = _pass_upwards(upper.coalesce(1).sortWithinPartitions(F.desc("depth"), "a", "b"), queue_limit)

    ends = paths.where("last").select("a", "b", "conv_id").union(ids.join(paths, "conv_id", "left_anti").select(none, none, "conv_id"))
    everything = nodes.select(columns).union(trunk.select(columns))
    parents = everything.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (everything.join(low.union(high), ["a", "b"]).join(_end_digests(ends), ["a", "b"], "left").join(parents, ["up_a", "up_b"])
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
