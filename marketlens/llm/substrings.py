"""Passages that repeat across documents, by relative Lempel-Ziv factoring.

Every document is factored against blocks of all documents with smaller ids.
Block borders depend on the words alone: each run of ``window`` words picks the
smallest hash among its short word groups as its anchor, and neighbouring runs
with the same anchor make up one block. Copies of a passage therefore fall into
equal blocks, and an index of blocks, not of words, finds them. Matching
neighbours join into one factor. Where a factor ends, blocks share an anchor but
differ; the runs inside those are looked up one by one, so that factors end
exactly where the copied text does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import NOT_SPACE, Words, text_slices

_PLACE = np.uint64((1 << 24) - 1)


def _least_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each value and the span - 1 values after it."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _blocks(words: Words, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First run, number of runs, anchor hash and content hash of every block."""
    hashes = words.hashes()
    starts, _ = words.windows(hashes, window)
    if not len(starts):
        return starts, starts, starts, starts
    groups = np.zeros(len(hashes), dtype=np.uint64)
    at, values = words.windows(hashes, group)
    groups[at] = values
    # of equal groups the last one counts, wherever the run lies
    ranks = groups & ~_PLACE | _PLACE - (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    places = (_PLACE - (_least_ahead(ranks, window - group + 1)[starts] & _PLACE)).astype(np.int64)
    anchors = starts + (places - starts & np.int64(_PLACE))  # places start again in very long texts
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(starts) != 1)]))
    sizes = np.diff(np.append(first, len(starts)))
    return starts[first], sizes, groups[anchors[first]], words.ranges(hashes, starts[first], starts[first] + sizes + window - 1)


def _index(documents: DataFrame, window: int, group: int) -> DataFrame:
    """The blocks of all documents, as (id, row, start, size, anchor, content)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words = Words(data, offsets, NOT_SPACE, lower=False)
                start, size, anchor, content = _blocks(words, window, group)
                document = words.document[start]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(document)), rows.column(1).take(pa.array(document)),
                     pa.array((start - words.first[document]).astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], names=["id", "row", "start", "size", "anchor", "content"])

    return documents.where("id is not null").mapInArrow(run, "id long, row long, start int, size int, anchor long, content long")


def _runs(documents: DataFrame, window: int) -> DataFrame:
    """Each run of the blocks listed in ``wanted``, as (hash, id, row, start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words = Words(data, offsets, NOT_SPACE, lower=False)
                wanted = rows.column(3)
                document = np.repeat(np.arange(len(rows)), np.asarray(wanted.value_lengths()))
                start, size = (np.asarray(wanted.flatten().field(k)).astype(np.int64) for k in (0, 1))
                begin = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                document = np.repeat(document, size)
                at = begin + words.first[document]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.ranges(words.hashes(), at, at + window).view(np.int64)), rows.column(0).take(pa.array(document)),
                     rows.column(1).take(pa.array(document)), pa.array(begin.astype(np.int32))], names=["hash", "id", "row", "start"])

    return documents.select("id", "row", "text", "wanted").mapInArrow(run, "hash long, id long, row long, start int")


def repeated_passages(documents: DataFrame, window: int = 50, group: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``repeats``: the ranges of words that lie in a run of ``window`` words found in a document with a smaller key.

    Words are parted by ASCII white space and compared as they are. Ranges are
    (start, end) in words, end exclusive; they may overlap. Texts shorter than
    the window, null and empty ones have none. Rows with a null key take no
    part; rows with the same key count as one document, so they do not repeat
    each other. Runs are compared by 128 bits of hashes. Other columns pass
    through; an input column named ``repeats`` is replaced.
    """
    documents = documents.drop("repeats").select(
        F.struct("*").alias("document"), F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    texts = documents.select("id", "row", "text")
    blocks = stored(_index(texts, window, group), "blocks")
    # the small sides of the joins are stored, so that Spark can broadcast them or split a common passage over tasks
    anchors = stored(blocks.groupBy("anchor").agg((F.min("content") < F.max("content")).alias("mixed"), (F.min("id") < F.max("id")).alias("several"))
                     .where("mixed or several").select("anchor", "mixed"), "anchors")
    shared = stored(blocks.join(anchors, "anchor"), "shared")
    known = shared.join(stored(shared.groupBy("anchor", "content").agg(F.min("id").alias("least")), "contents"), ["anchor", "content"])
    whole = known.where("least < id").select("id", "row", "start", (F.col("start") + F.col("size") + window - 1).alias("end"))
    # anchors whose blocks differ: a factor may end inside the first copy of each
    edges = known.where("least = id and mixed").groupBy("id", "row").agg(F.collect_list(F.struct("start", "size")).alias("wanted"))
    runs = stored(_runs(texts.join(edges, ["id", "row"]), window), "runs")
    first = runs.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("hash", "least")
    parts = runs.join(stored(first, "first"), "hash").where("least < id").select("id", "row", "start", (F.col("start") + window).alias("end"))
    repeats = whole.union(parts).groupBy("id", "row").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    return documents.join(repeats, ["id", "row"], "left").select("document.*", "repeats")


def kept_words_report(found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of words, how many lie in repeats, and the SHA-256 of the others joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, repeats in zip(batch.column(1), batch.column(2)):
                words = t.as_buffer().to_pybytes().split() if t.is_valid else []
                count = len(words)
                if repeats.is_valid:
                    change = np.zeros(count + 1, dtype=np.int64)
                    ranges = repeats.values
                    np.add.at(change, np.asarray(ranges.field(0)), 1)
                    np.add.at(change, np.asarray(ranges.field(1)), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((count, count - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 3, (pa.int64(), pa.int64(), pa.string())))],
                                             names=[key, "n_words", "n_removed", "kept_sha256"])

    kind = found.schema[key].dataType.simpleString()
    return found.select(key, text, "repeats").mapInArrow(run, f"`{key}` {kind}, n_words long, n_removed long, kept_sha256 string")
