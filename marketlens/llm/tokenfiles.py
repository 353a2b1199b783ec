"""Token ids of a corpus in compressed files that allow random access.

A file set is a Parquet folder with one row per block of about ``BLOCK_IDS``
ids. Re-Pair grammar compression shrinks each block: frequent pairs of adjacent
symbols become new symbols, round after round. A row holds

- ``shard``, ``start``: the file's place in document order, and how many ids of
  the shard come before the block,
- ``doc_ids``, ``counts``: the block's documents and their numbers of ids,
- ``base``, ``rules``: symbol ``base + k`` stands for the k-th pair of rules,
- ``widths``: how many ids each rule expands to, so that a reader finds any id
  by adding up widths and expands only the symbols it needs,
- ``codes``: the symbols left, 16 bits each where they fit, else 32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .bpe import encoder
from .text import text_slices

BLOCK_IDS = 1 << 20
_SLOTS = 20  # bits of the table that counts pairs
_BLOCK = "shard int, start long, n_ids long, doc_ids array<long>, counts array<long>, base long, rules binary, widths binary, codes binary"


def compress(ids: np.ndarray, rounds: int = 8, least: int = 16) -> tuple[int, np.ndarray, np.ndarray]:
    """Replaces pairs that occur ``least`` times or more; returns base, rules and codes.

    Every round counts the pairs in a hash table that keeps one pair for each
    slot. A pair that loses its slot can win one in a later round.
    """
    codes = ids.astype(np.uint32)
    base = int(codes.max()) + 1 if len(codes) else 1
    room = (1 << 16) - base if base < 60_000 else (1 << 31) - base
    rules = np.zeros((0, 2), dtype=np.uint32)
    for _ in range(rounds):
        if len(codes) < 2 or len(rules) >= room:
            break
        pairs = codes[:-1].astype(np.uint64) << np.uint64(32) | codes[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)
        owner = np.zeros(1 << _SLOTS, dtype=np.uint64)
        owner[slots] = pairs
        owned = owner[slots] == pairs
        counts = np.bincount(slots[owned], minlength=1 << _SLOTS)
        frequent = np.flatnonzero(counts >= least)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")][:room - len(rules)]
        if not len(frequent):
            break
        symbol = np.zeros(1 << _SLOTS, dtype=np.uint32)
        symbol[frequent] = base + len(rules) + np.arange(len(frequent), dtype=np.uint32)
        spots = np.flatnonzero(owned & (symbol[slots] > 0))
        # of pairs that overlap, every second one from the left is replaced
        run = np.concatenate([[True], np.diff(spots) > 1])
        spots = spots[(spots - np.maximum.accumulate(np.where(run, spots, 0))) % 2 == 0]
        rules = np.concatenate([rules, np.stack([owner[frequent] >> np.uint64(32), owner[frequent] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)])
        codes[spots] = symbol[slots[spots]]
        codes = np.delete(codes, spots + 1)
    return base, rules, codes


def rule_widths(base: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to."""
    widths = np.zeros(len(rules), dtype=np.uint32)
    while len(todo := np.flatnonzero(widths == 0)):
        parts = rules[todo].astype(np.int64) - base
        sizes = np.where(parts < 0, 1, widths[np.maximum(parts, 0)])
        widths[todo] = np.where((sizes > 0).all(axis=1), sizes.sum(axis=1), 0)
    return widths


def expand(base: int, rules: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids that codes stand for."""
    codes = codes.astype(np.uint32)
    while (made := codes >= base).any():
        spots = np.flatnonzero(made) + np.arange(made.sum())
        pairs = rules[codes[made] - base]
        codes = np.repeat(codes, 1 + made)
        codes[spots], codes[spots + 1] = pairs[:, 0], pairs[:, 1]
    return codes


def read_ids(block: dict, begin: int, end: int) -> np.ndarray:
    """Ids begin..end-1 of a stored block, expanding only the codes that hold them."""
    base = block["base"]
    rules = np.frombuffer(block["rules"], dtype="<u4").reshape(-1, 2)
    widths = np.frombuffer(block["widths"], dtype="<u4")
    codes = np.frombuffer(block["codes"], dtype="<u2" if base + len(rules) <= 1 << 16 else "<u4")
    sizes = np.ones(len(codes), dtype=np.int64)
    sizes[codes >= base] = widths[codes[codes >= base].astype(np.int64) - base]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, begin, side="right"), np.searchsorted(ends, end)
    before = int(ends[low - 1]) if low else 0
    return expand(base, rules, codes[low:high + 1])[begin - before:end - before]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, appends ``end_id`` and stores the ids in ascending key order.

    Null and empty texts hold the end id alone. Rows with a null key come
    first; rows with the same key are ordered by their text. Other columns are
    not stored.
    """

    def block(shard: int, start: int, keys: list, parts: list[np.ndarray]) -> dict:
        ids = np.concatenate(parts)
        base, rules, codes = compress(ids)
        narrow = base + len(rules) <= 1 << 16
        return {"shard": shard, "start": start, "n_ids": len(ids), "doc_ids": keys, "counts": [len(p) for p in parts], "base": base,
                "rules": rules.astype("<u4").tobytes(), "widths": rule_widths(base, rules).astype("<u4").tobytes(),
                "codes": codes.astype("<u2" if narrow else "<u4").tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, held, keys, parts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                for k, ids in zip(rows.column(0).to_pylist(), encoder(tokenizer).encode_texts(data, offsets)):
                    keys.append(k)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    held += len(parts[-1])
                    if held >= BLOCK_IDS:
                        yield pa.RecordBatch.from_pylist([block(shard, start, keys, parts)], schema=kind)
                        start, held, keys, parts = start + held, 0, [], []
        if parts:
            yield pa.RecordBatch.from_pylist([block(shard, start, keys, parts)], schema=kind)

    kind = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("counts", pa.list_(pa.int64())), ("base", pa.int64()), ("rules", pa.binary()), ("widths", pa.binary()), ("codes", pa.binary())])
    (documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, _BLOCK).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens and its ids as binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_ids(row, 0, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + row["start"]), pa.array(row["counts"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(folder)
    # one row per file, so this window and the broadcast stay small
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return blocks.join(F.broadcast(before), "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_checksums(stored: DataFrame) -> DataFrame:
    """Per stored document the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
