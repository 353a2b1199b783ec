"""Documents that contain passages of benchmark items.

An item's windows are its runs of ``window`` consecutive words, or the whole
item if it has fewer. A document must hold every shingle of a window to hold the
window, so a prefix of one shingle is enough to find candidates, and the rarest
one finds the fewest. Its place in the window and the length of the document
bound where the window can lie, and there the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import LETTER_OR_DIGIT, Words, text_slices

def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """The windows of each item, as (item_id, words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found, words = [], Words(data, offsets, LETTER_OR_DIGIT)
                for k, item in enumerate(rows.column(0).to_pylist()):
                    n = int(words.counts[k])
                    length = min(window, n)
                    for a in range(words.first[k], words.first[k + 1] - length + 1) if n else ():
                        found.append((item, words.joined(a, a + length)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], []], (rows.schema.field(0).type, pa.binary()))],
                                                 names=["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words binary")


class _Index:
    """Windows by the hash of one of their shingles."""

    def __init__(self, windows: list[tuple[bytes, list[str]]], shingle: int):
        self.words = [w for w, _ in windows]
        self.items = [i for _, i in windows]
        self.length = np.array([w.count(b" ") + 1 for w in self.words], dtype=np.int64)
        text = np.frombuffer(b" ".join(self.words), dtype=np.uint8)
        sizes = np.array([len(w) + 1 for w in self.words], dtype=np.int64)
        parts = Words(text, np.concatenate([[0], np.cumsum(sizes)[:-1], [len(text)]]), LETTER_OR_DIGIT)
        hashes, found = parts.hashes(), []
        for size in range(1, shingle + 1):  # windows shorter than a shingle are one shingle
            starts, keys = parts.windows(hashes, size)
            window = parts.document[starts]
            use = (self.length[window] == size) | (size == shingle) & (self.length[window] > size)
            found.append((keys[use], window[use], (starts - parts.first[window])[use], np.full(use.sum(), size)))
        self.key, self.window, self.at, self.size = map(np.concatenate, zip(*found))
        self.sizes = np.unique(self.size)

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Leaves the rarest shingle of each window; of equally rare ones, that of the smallest hash."""
        often = np.array([counts.get(k, 0) for k in self.key.tolist()], dtype=np.int64)
        order = np.lexsort((self.at, self.key, often, self.window))
        order = order[np.concatenate([[True], np.diff(self.window[order]) > 0])] if len(order) else order
        order = order[np.argsort(self.key[order], kind="stable")]
        self.key, self.window, self.at, self.size = (x[order] for x in (self.key, self.window, self.at, self.size))


def _counted(documents: DataFrame, index, text: str) -> dict[int, int]:
    """How often each shingle of the index occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unique(index.value.key)
        counts = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch, text):
                words = Words(data, offsets, LETTER_OR_DIGIT)
                hashes = words.hashes()
                for size in index.value.sizes.tolist():
                    keys = words.windows(hashes, size)[1]
                    spots = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                    counts += np.bincount(spots[wanted[spots] == keys], minlength=len(wanted))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some].view(np.int64)), pa.array(counts[some])], names=["key", "n"])

    rows = documents.select(text).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return {r.key & (1 << 64) - 1: r.n for r in rows}


def find_benchmark_passages(documents: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3, block: int = 200_000,
                            text: str = "text") -> DataFrame:
    """Adds n_words, hits and items to each document.

    ``hits`` lists the numbers of the words that lie in an occurrence of an item
    window, ``items`` the distinct item ids, as strings in order, whose windows
    occur. Words are runs of letters, digits and characters outside ASCII,
    after A-Z became lower case. Null and empty documents have no words, and
    null and empty items no windows; items with a null id count as id "null".
    Repeated items and documents each keep their own id and row.

    The distinct windows are broadcast in blocks of at most ``block``. One block
    is the usual case; each further one takes another pass over the documents,
    so memory stays bounded for any number of items. Input columns with the
    names of the results are replaced.
    """
    spark = documents.sparkSession
    windows = (_item_windows(items, window)
               .groupBy("words").agg(F.array_sort(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("null")))).alias("items")))
    windows = stored(windows, "windows")
    blocks = max(1, -(-windows.count() // block))
    result = documents.drop("n_words", "hits", "items").selectExpr("*", "0L as n_words", "array(0L) as hits", "array('') as items")
    schema = result.schema
    result = documents.drop("n_words", "hits", "items")
    for k in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).collect()
        index = _Index([(bytes(r.words), r["items"]) for r in rows], shingle) if rows else None
        if index:
            shared = spark.sparkContext.broadcast(index)
            index.keep_rarest(_counted(documents, shared, text))
        if k:
            result = stored(result, "passages")
        result = result.mapInArrow(_matcher(spark.sparkContext.broadcast(index), text), schema)
    return result


def _matcher(shared, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                words = Words(data, offsets, LETTER_OR_DIGIT)
                hit = np.zeros(len(words.starts), dtype=bool)
                found: dict[int, set[str]] = {}
                for document, begin, which in _matches(index, words) if index else ():
                    hit[begin:begin + int(index.length[which])] = True
                    found.setdefault(document, set()).update(index.items[which])
                hits = [np.flatnonzero(hit[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
                items = [sorted(found.get(k, ())) for k in range(len(rows))]
                if "hits" in rows.schema.names:  # join what earlier blocks found
                    hits = [np.union1d(h, np.array(old, dtype=np.int64)) for h, old in zip(hits, rows.column("hits").to_pylist())]
                    items = [sorted({*i, *old}) for i, old in zip(items, rows.column("items").to_pylist())]
                    rows = rows.drop_columns(["n_words", "hits", "items"])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(words.counts.astype(np.int64)), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                    names=[*rows.schema.names, "n_words", "hits", "items"])

    return run


def _matches(index: _Index, words: Words) -> Iterator[tuple[int, int, int]]:
    """(document, first word, window) of every occurrence."""
    hashes = words.hashes()
    for size in index.sizes.tolist():
        starts, keys = words.windows(hashes, size)
        low, high = np.searchsorted(index.key, keys), np.searchsorted(index.key, keys, side="right")
        some = np.flatnonzero(high > low)
        repeats = (high - low)[some]
        spots = np.repeat(low[some] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
        which, begin = index.window[spots], np.repeat(starts[some], repeats) - index.at[spots]
        document = np.repeat(words.document[starts[some]], repeats)
        fits = (index.size[spots] == size) & (begin >= words.first[document]) & (begin + index.length[which] <= words.first[document + 1])
        for d, b, w in zip(document[fits].tolist(), begin[fits].tolist(), which[fits].tolist()):
            if words.joined(b, b + int(index.length[w])) == index.words[w]:
                yield d, b, w


def passage_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and a digest of the items found in each document."""
    return found.select(key, "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
