"""Probability of texts under a byte model that mixes several contexts bit by bit.

Each byte is predicted as eight bits. For every bit, hashed contexts of one to
four bytes each give a prediction, learned from counts over all training
documents. A gate, the bit's place and whether the longest context is known,
selects the weights that combine them. A prediction depends on the byte and the
context before it alone, so the weights are learned from the counts of these:
logistic regression over every training byte. Along a document the combined
prediction is refined by how well it did on the document so far.

Word counts over the same training documents give a plain baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import NOT_SPACE, Words, text_slices

ORDERS = (1, 2, 3, 4)  # seven at most, so that a context and the next byte fit in 64 bits
_SLOTS = 21  # bits of each context's table
_SCALE = 15.0  # steps of a stored prediction for each unit of log odds
_PAD = max(ORDERS)
_SEGMENT = 1024  # bytes between refinements
_SLICE = 1 << 20
_PART = 1 << 13  # bytes worked on at a time


def _laid_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with zeros before each and one after it; the places to predict, and the first of each text."""
    sizes = np.diff(offsets)
    shift = np.repeat(np.arange(1, len(sizes) + 1) * _PAD + np.arange(len(sizes)), sizes)
    out = np.zeros(len(data) + len(sizes) * (_PAD + 1), dtype=np.uint64)
    out[np.arange(len(data)) + shift] = data
    ends = offsets[1:] + np.arange(1, len(sizes) + 1) * _PAD + np.arange(len(sizes))
    places = np.sort(np.concatenate([np.arange(len(data)) + shift, ends]))
    return out, places, offsets[:-1] + np.arange(len(sizes))


def _contexts(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes before each place, the nearest one lowest."""
    return sum(padded[places - k] << np.uint64(8 * (k - 1)) for k in range(1, _PAD + 1))


def _with_contexts(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The byte at each place with the longest context before it."""
    return _contexts(padded, places) << np.uint64(8) | padded[places]


def _lines(context: np.ndarray, ahead: np.ndarray | int = 0) -> list[np.ndarray]:
    """Where each order's predictions for a context and the four bits known of the next byte, if any, begin.

    A line holds the predictions of the next four bits side by side, one for each
    way the bits before them may go.
    """
    hashes = [((context & np.uint64((1 << 8 * k) - 1)) + np.uint64(k << 56) ^ np.uint64(0x5BD1E995)) * np.uint64(0x9E3779B97F4A7C15) for k in ORDERS]
    return [((h + ahead * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SLOTS)).astype(np.int64) & ~15 for h in hashes]


def _bits(byte: np.ndarray, context: np.ndarray) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For each bit of the next bytes: its level, each order's line, and the place in the lines."""
    for half in (0, 1):
        lines = _lines(context, (byte >> 4 | 16).astype(np.uint64) if half else 0)
        nibble = 16 | (byte >> 4 if not half else byte & 15)
        for level in range(4):
            yield half * 4 + level, lines, nibble >> (4 - level)


class _Tally:
    """Counts of 64-bit keys, merged now and then so that memory follows the distinct ones."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        if len(self.parts) == 8:
            self.parts = [self.merged()]

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, which = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(k for k, _ in self.parts)]), return_inverse=True)
        return keys, np.bincount(which, np.concatenate([np.zeros(0), *(n for _, n in self.parts)]), minlength=len(keys)).astype(np.int64)


def _tallied(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each key that ``keys`` finds in the texts occurs, as (key, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text", _SLICE):
                tally.add(keys(data, offsets))
        found, n = tally.merged()
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the longest context before it."""
    padded, places, _ = _laid_out(data, offsets)
    return _with_contexts(padded, places)


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash of each lower-cased word, and 0 for the end of each text."""
    return np.append(Words(data, offsets, NOT_SPACE).hashes(), np.zeros(len(offsets) - 1, dtype=np.uint64))


def _tables(grams: DataFrame) -> np.ndarray:
    """Log odds of each bit in each context, in steps; zero where nothing is known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(ORDERS) << _SLOTS))
        for batch in batches:
            gram, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            byte = gram & 255
            for level, lines, node in _bits(byte, gram.view(np.uint64) >> np.uint64(8)):
                for k, line in enumerate(lines):
                    np.add.at(sums, (byte >> (7 - level) & 1, (k << _SLOTS) + line + node), n)
        some = np.flatnonzero(sums.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array(s[some]) for s in sums)], names=["slot", "zeros", "ones"])

    odds = F.round(_SCALE * F.log((F.sum("ones") + 0.4) / (F.sum("zeros") + 0.4)))
    rows = (grams.mapInArrow(run, "slot int, zeros double, ones double").groupBy("slot")
            .agg(F.greatest(F.lit(-127), F.least(F.lit(127), odds)).cast("tinyint").alias("odds")).toArrow())
    out = np.zeros(len(ORDERS) << _SLOTS, dtype=np.int8)
    out[rows["slot"].to_numpy()] = rows["odds"].to_numpy()
    return out.reshape(len(ORDERS), -1)


class Mixer:
    """Predictions of each context and the weights that combine them."""

    def __init__(self, tables: np.ndarray):
        self.tables = tables
        self.weights = np.full((8, 2, len(ORDERS)), 1 / len(ORDERS) / _SCALE, dtype=np.float32)

    def logits(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of bytes with their contexts: the contexts' predictions, whether the longest is known, and the log odds of the bit as it is."""
        byte = (grams & np.uint64(255)).astype(np.int64)
        signs = np.ascontiguousarray(np.unpackbits(byte.astype(np.uint8)[:, None], axis=1).T).astype(np.float32) * 2 - 1
        steps, at = np.empty((len(ORDERS), len(grams)), dtype=np.int8), np.empty_like(byte)
        for level, lines, node in _bits(byte, grams >> np.uint64(8)):
            weights = self.weights[level]
            for row, table, line in zip(steps, self.tables, lines):
                np.take(table, np.add(line, node, out=at), out=row, mode="clip")
            odds, known = steps.astype(np.float32), steps[-1] != 0
            yield odds, known, np.where(known, weights[1] @ odds, weights[0] @ odds) * signs[level]

    def slopes(self, padded: np.ndarray, places: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each level and gate: gradient and curvature of the log probability of bytes that occur ``n`` times each."""
        out = np.zeros((*self.weights.shape[:2], len(ORDERS) * (len(ORDERS) + 1)))
        grams = _with_contexts(padded, places)
        for start in range(0, len(grams), _PART):
            part, times = grams[start:start + _PART], n[start:start + _PART]
            for level, (odds, known, logit) in enumerate(self.logits(part)):
                sign = ((part >> np.uint64(7 - level)) & np.uint64(1)).astype(np.float32) * 2 - 1
                miss = 1 / (1 + np.exp(np.clip(logit, -30, 30)))
                for g, chosen in enumerate((~known, known)):
                    out[level, g, :len(ORDERS)] += odds @ (sign * miss * times * chosen)
                    out[level, g, len(ORDERS):] += ((odds * (miss * (1 - miss) * times * chosen)) @ odds.T).ravel()
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of each text and its end."""
        padded, places, first = _laid_out(data, offsets)
        # the scale of the predictions follows the gradient over earlier segments of the same text
        sizes = np.diff(offsets) + 1
        within = np.arange(len(places)) - np.repeat(first, sizes)
        starts = np.flatnonzero(within % _SEGMENT == 0)
        lengths = np.diff(np.append(starts, len(places)))
        # a byte is predicted once for all places where it follows the same context
        grams, which = np.unique(_with_contexts(padded, places), return_inverse=True)
        logits = np.empty((len(grams), 8), dtype=np.float32)
        slope = np.zeros(len(grams), dtype=np.float32)
        # in parts that fit the processor's cache
        for start in range(0, len(grams), _PART):
            part = slice(start, start + _PART)
            for level, (_, _, logit) in enumerate(self.logits(grams[part])):
                logits[part, level] = logit
                slope[part] += logit / (1 + np.exp(np.minimum(logit, 30)))
        gradient = np.add.reduceat(slope[which], starts, dtype=np.float64)
        before = np.cumsum(gradient) - gradient
        opening = np.searchsorted(starts, first)
        seen = within[starts]
        before -= np.repeat(before[opening], np.diff(np.append(opening, len(starts))))
        scale = np.repeat(np.clip(1 + before / (seen + 4 * _SEGMENT), 0.5, 2), lengths).astype(np.float32)
        cost = np.empty(len(places))
        for start in range(0, len(places), _PART):
            part = slice(start, start + _PART)
            against = 1 + np.exp(np.minimum(np.ascontiguousarray(np.take(logits, which[part], axis=0).T) * -scale[part], 20))
            cost[part] = np.log(against[:4].prod(axis=0)) + np.log(against[4:].prod(axis=0))
        return -np.add.reduceat(cost, first)


def _fitted(grams: DataFrame, mixer: Mixer, rounds: int = 4) -> Mixer:
    """Learns the weights from all training bytes by Newton steps over their counts."""
    for _ in range(rounds):
        shared = grams.sparkSession.sparkContext.broadcast(mixer)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1)
            for batch in batches:
                gram, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
                padded = np.stack([gram >> np.uint64(8 * k) & np.uint64(255) for k in range(_PAD, -1, -1)], axis=1).ravel()
                sums = sums + shared.value.slopes(padded, np.arange(_PAD, len(padded), _PAD + 1), n).ravel()
            if len(sums) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "s"])

        rows = grams.mapInArrow(run, "at long, s double").groupBy("at").agg(F.sum("s").alias("s")).orderBy("at").collect()
        shared.unpersist()
        if not rows:
            break
        sums = np.array([r.s for r in rows]).reshape(*mixer.weights.shape[:2], -1)
        slope, curve = sums[..., :len(ORDERS)], sums[..., len(ORDERS):].reshape(*mixer.weights.shape, len(ORDERS))
        # a little more curvature keeps weights where they are that the texts say nothing about
        mixer.weights += np.linalg.solve(curve + np.eye(len(ORDERS)) * _SCALE ** 2, slope[..., None])[..., 0].astype(np.float32)
    return mixer


def score_documents(documents: DataFrame, held_out: str, frequent: int = 1 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text: (key, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte).

    ``held_out`` is an SQL condition; rows for which it is not true are learned
    from. Scores are log10 probabilities: ``base_score`` of the words and the end
    of the text under smoothed word counts, ``score`` of its bytes and its end
    under the mixed model. Null texts count as empty. Every row, repeated ones
    included, is scored and counted by itself.

    Counts of the ``frequent`` most frequent words are broadcast. Those of all
    other words are joined, so that the vocabulary may grow without bound. Words
    are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")
    words = stored(_tallied(training, _word_keys).withColumnRenamed("key", "word"), "words")
    levels = words.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    total, distinct = sum(r.n for r in levels), sum(r.words for r in levels)
    above = np.cumsum([r.words for r in levels])
    least = min([2 ** r.level for r, n in zip(levels, above) if n <= frequent], default=1 << 62)
    known = words.where(F.col("n") >= least).toArrow()
    known_words, known_counts = known["word"].to_numpy(), known["n"].to_numpy()
    order = np.argsort(known_words)
    grams = stored(_tallied(training, _grams), "grams")
    mixer = _fitted(grams, Mixer(_tables(grams)))
    shared = spark.sparkContext.broadcast((mixer, known_words[order], known_counts[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, known_words, known_counts = shared.value
        serial = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", _SLICE):
                found = Words(data, offsets, NOT_SPACE)
                hashes = np.insert(found.hashes().view(np.int64), found.first[1:], 0)  # the end follows each text's words
                first = found.first[:-1] + np.arange(len(part))
                spots = np.minimum(np.searchsorted(known_words, hashes), max(0, len(known_words) - 1))
                hit = known_words[spots] == hashes if len(known_words) else np.zeros(len(hashes), dtype=bool)
                base = np.zeros(len(hashes))
                base[hit] = np.log10((known_counts[spots[hit]] + 1) / (total + distinct + 1))
                rare = np.concatenate([[0], np.cumsum(~hit)])[np.append(first, len(hashes))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(serial) for _ in range(len(part))], pa.int64()), part.column(0), part.column(2), pa.array(found.counts + 1, pa.int64()),
                     pa.array(np.add.reduceat(hit.astype(np.int64), first)), pa.array(np.add.reduceat(base, first)),
                     pa.array(mixer.score(data, offsets) / np.log(10)), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~hit]))],
                    names=["serial", "key", "held_out", "n_tokens", "n_known", "base", "score", "n_bytes", "rare"])

    kind = documents.schema[key].dataType.simpleString()
    scored = stored(rows.mapInArrow(run, f"serial long, key {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, n_bytes long, rare array<long>"), "scores")
    others = (scored.select("serial", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word", "left")
              .groupBy("serial").agg(F.count("n").alias("more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))).alias("rest")))
    return scored.join(others, "serial", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
