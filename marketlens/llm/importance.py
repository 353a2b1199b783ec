"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of target texts and one of raw
texts, give each document an importance: the log ratio of its probabilities. The
documents kept are the top k by importance plus Gumbel noise, which draws them
without replacement with chances in proportion to that ratio. k is how many
documents reach the importance that all but a small share of the target texts
reach.

The n-grams are single words, pairs of neighbouring words, runs of other
characters with how often they occur, and how often a word follows itself. All
of them count, each by how surely the labelled texts show that it tells target
texts from rejected ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import LETTER_OR_DIGIT, NOT_SPACE, Words, mixed, text_slices

_BUCKETS = 20  # bits, for pairs of words and for all others
_SIZE = 2 << _BUCKETS
_SIGNS = NOT_SPACE & ~LETTER_OR_DIGIT
_SIGNS[ord("A"):ord("Z") + 1] = False


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) of every n-gram, each once a document."""
    words, signs = Words(data, offsets, LETTER_OR_DIGIT), Words(data, offsets, _SIGNS, lower=False)
    hashes = words.hashes()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.document[1:] == words.document[:-1]))
    buckets = np.uint64(64 - _BUCKETS)
    # 40 bits for the n-gram and the rest for the document, so that one sort counts both
    counted = np.concatenate([signs.hashes() >> np.uint64(24), np.zeros(len(again), dtype=np.uint64)])
    owner = np.concatenate([signs.document, words.document[again]]).astype(np.uint64)
    pairs, times = np.unique(owner << np.uint64(40) | counted, return_counts=True)
    levels = mixed(((pairs & np.uint64((1 << 40) - 1)) << np.uint64(6)) + np.log2(np.maximum(times, 1)).astype(np.uint64) + np.uint64(1)) >> buckets
    at, neighbours = words.windows(hashes, 2)
    document = np.concatenate([words.document, (pairs >> np.uint64(40)).astype(np.int64), words.document[at]])
    bucket = np.concatenate([hashes >> buckets, levels, (neighbours >> buckets) + np.uint64(1 << _BUCKETS)]).astype(np.int64)
    found = np.unique(document * _SIZE + bucket)
    return found // _SIZE, found % _SIZE


def fit_importance(texts: DataFrame, deviations: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """The log ratio for each bucket of n-grams, from rows (text, target).

    All texts make up the raw model, those with a true ``target`` the target
    model; a false one marks a rejected text, null an unlabelled one. A ratio has
    half its weight where the labels part by ``deviations`` standard deviations
    (of a likelihood-ratio test), almost none well below and all of it well above.
    The second result holds the ratios for the target texts themselves, each as if
    it were no target text. Without target or rejected texts all ratios are 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, _SIZE + 1), dtype=np.int64)  # the last place counts texts
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", 1 << 19):
                side = rows.column(1).to_numpy()
                document, bucket = _features(data, offsets)
                for count, members in zip(counts, (side >= 0, side == 2, side == 1)):
                    np.add.at(count, bucket[members[document]], 1)
                    count[-1] += members.sum()
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array(c[some]) for c in counts)], names=["bucket", "raw", "target", "rejected"])

    side = F.when(F.col("target"), 2).when(~F.col("target"), 1).otherwise(0).alias("side")
    rows = (texts.select("text", side).mapInArrow(run, "bucket int, raw long, target long, rejected long")
            .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("raw", "target", "rejected"))).toArrow())
    raw, target, rejected = counts = np.zeros((3, _SIZE + 1))
    for count, name in zip(counts, ("raw", "target", "rejected")):
        count[rows["bucket"].to_numpy()] = rows[name].to_numpy()
    if not target[-1] or not rejected[-1]:
        return np.zeros(_SIZE), np.zeros(_SIZE)
    expected = np.maximum(0, raw[:-1] - 1) * target[-1] / raw[-1]  # every text is one of those counted
    share = target[-1] / (target[-1] + rejected[-1])

    def ratios(found: np.ndarray) -> np.ndarray:
        labelled = found + rejected[:-1]
        surprise = 2 * sum(n * np.log(np.maximum(n, 1) / np.maximum(labelled * part, 1e-9)) for n, part in ((found, share), (rejected[:-1], 1 - share)))
        surprise = np.maximum(0, surprise) ** 3
        return np.log((found + 1) / (expected + 1)) * surprise / (surprise + deviations ** 6)

    return ratios(target[:-1]), ratios(np.maximum(0, target[:-1] - 1))


def with_importance(documents: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``importance``: the summed log ratios of each text's n-grams, 0 for a null or empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    documents = documents.drop("importance")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text, 1 << 19):
                document, bucket = _features(data, offsets)
                sums = np.bincount(document, shared.value[bucket], minlength=len(rows)).astype(np.float64)  # of nothing it gives integers
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sums)], names=[*rows.schema.names, "importance"])

    return documents.mapInArrow(run, documents.selectExpr("*", "0D as importance").schema)


def kth_largest(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a column without nulls, by counting ranges until few values are left."""
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(column.between(low, high))
        width = (high - low) / 1000
        bins = inside.groupBy(F.least(F.lit(999), F.floor((column - low) / width)).alias("bin") if width > 0 else F.lit(0).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if k <= b.n:
                break
            k -= b.n
        low, high = b.low, b.high
        if low == high:
            return low
        if b.n <= few:
            return sorted((r[0] for r in values.where(column.between(low, high)).collect()), reverse=True)[k - 1]


def draw_by_importance(scored: DataFrame, k: int | None = None, bar: float = 0.0, noise: float = 1.0, seed: int = 42, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The k rows with the highest ``importance`` plus Gumbel noise; by default k is the number of rows that reach ``bar``.

    With a noise of 1 this draws rows one after the other without replacement,
    each with a chance in proportion to exp(importance); less noise sharpens the
    chances. The noise comes from a hash of seed, key and text, so rows equal in
    both share their fate, as do ties at the k-th place.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.col("importance") - noise * F.log(-F.log(uniform))
    values = stored(scored.select(drawn.alias("drawn"), "importance"), "importance")
    if k is None:
        k = values.where(F.col("importance") >= bar).count()
    return scored.where(drawn >= kth_largest(values.select("drawn"), k)) if k > 0 else scored.where("false")


def select_documents(documents: DataFrame, labels: DataFrame, target: str, most_labelled: int = 200_000, lost: float = 0.01, noise: float = 0.3,
                     seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that importance resampling keeps, with their ``importance``.

    ``target`` is an SQL condition on ``labels``; labels for which it is null do
    not count. The raw model counts all documents, the target model about ``most_labelled``
    labelled ones at most, chosen by a hash of the key. ``lost`` is the share of target texts
    that may fall below the bar that sets how many documents are kept, and ``noise``
    scales the Gumbel noise of the draw: 1 draws in proportion to the ratio of the models,
    less loses fewer target-like documents to chance. Rows with the same key and text share their
    fate, as do ties at the k-th place. Null and empty texts have importance 0. An
    input column named ``importance`` is replaced. Without labels, or with no labels
    on one side, every document is kept.
    """
    marked = labels.select(F.col(key).alias("_key"), F.expr(target).alias("target")).where("target is not null and _key is not null").dropDuplicates(["_key"])
    sides = {r.target: r["count"] for r in marked.groupBy("target").count().collect()}
    if len(sides) < 2:
        return with_importance(documents, np.zeros(_SIZE), text)
    share = min(1.0, most_labelled / sum(sides.values()))
    some = F.broadcast(marked.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < share * (1 << 20)))
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(some, "_key", "left").select("text", "target")
    ratios, own = fit_importance(texts)
    bar = with_importance(texts.where("target"), own).agg(F.percentile_approx("importance", lost, 10_000)).first()[0]
    scored = with_importance(documents, ratios, text)
    if bar is None or not ratios.any():
        return scored
    return draw_by_importance(scored, None, bar, noise, seed, key, text)
