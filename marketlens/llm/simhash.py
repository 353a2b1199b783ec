"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from the binary Golay code of length 23, in which every word
lies within three bits of exactly one codeword. Two words that differ in at most
two bits both lie within four bits of the codeword nearest to the word between
them, so they share a key when each takes all codewords within four bits: one
codeword, or six for words three bits away from the nearest.

A 64-bit fingerprint is cut into segments of 22, 21 and 21 bits. Of two
differing bits at most two segments hold any, so one segment is equal; it is
joined exactly, together with the Golay keys of the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

MAX_BITS = 2  # what the keys are complete for
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _patterns() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes by byte of a word, and for each syndrome the up to six error patterns of at most four bits."""
    unit = [_syndrome(1 << k) for k in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for k in bits:
                s ^= unit[k]
            found[s].append(sum(1 << k for k in bits))
    by_byte = np.array([[_syndrome(v << 8 * k) if v << 8 * k < 1 << 23 else 0 for v in range(256)] for k in range(3)])
    return by_byte, np.array([(p + p[:1] * 6)[:6] for p in found])


_BY_BYTE, _ERRORS = _patterns()


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Index of each codeword within four bits of 23-bit words: six columns, the first repeated where there are fewer."""
    s = _BY_BYTE[0][words & 255] ^ _BY_BYTE[1][words >> 8 & 255] ^ _BY_BYTE[2][words >> 16]
    return (words[:, None] ^ _ERRORS[s]) >> 11


def segment_keys(fingerprints: np.ndarray) -> np.ndarray:
    """The join keys of signed 64-bit fingerprints, 18 columns with repeats."""
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in _SEGMENTS]
    return np.concatenate([(k << 34 | parts[k] << 12)[:, None] | golay_keys(parts[(k + 1) % 3]) for k in range(3)], axis=1)


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed SimHash of a text whose words are parted by ASCII white space."""
    words = text.split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], dtype="<u8")
    counts = sum(np.unpackbits(hashes[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for k in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprints(documents: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """SimHash of each text over its lower-cased word shingles, as (key, fp)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes().translate(_LOWER), shingle) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[key, "fp"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, fp long")


def fingerprint_links(distinct: DataFrame, bits: int = MAX_BITS, crowd: int = 32) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most ``bits`` bits apart.

    Fingerprints that share a key are compared pair by pair, unless more than
    ``crowd`` share it. Those are linked through the fingerprints one bit away:
    two lie within two bits exactly if they have such a neighbour in common, and
    at most 65 have the same one. With a smaller ``bits`` all are compared.

    All tables here grow with the documents, so their joins are merges: keys pack
    so well that Spark would take millions of them for small enough to broadcast.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be from 0 to {MAX_BITS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.sort(segment_keys(fp), axis=1)
            new = np.concatenate([np.ones((len(keys), 1), dtype=bool), keys[:, 1:] != keys[:, :-1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(np.repeat(fp, new.sum(axis=1)))], names=["key", "fp"])

    keyed = distinct.select("fp").mapInArrow(run, "key long, fp long")
    sizes = keyed.groupBy("key").count()
    few = keyed.join(sizes.where(F.col("count").between(2, crowd if bits == MAX_BITS else 1 << 62)).select("key").hint("merge"), "key")
    other = few.withColumnRenamed("fp", "other")
    links = few.join(other.hint("merge"), "key").where((F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= bits))
    links = links.select(F.col("fp").alias("a"), F.col("other").alias("b"))
    if bits < MAX_BITS:
        return links
    many = keyed.join(sizes.where(F.col("count") > crowd).select("key").hint("merge"), "key").select("fp").distinct()
    near = F.explode(F.expr("concat(array(fp), transform(sequence(0, 63), k -> fp ^ shiftleft(1L, k)))"))
    groups = many.select("fp", near.alias("near")).groupBy("near").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return links.union(groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and group, as (key, fingerprint, component_id).

    A group holds the documents connected by fingerprints at most ``bits`` bits
    apart; its id is its smallest key. Null, empty and blank texts have
    fingerprint zero and form a group like any other. Rows with a null key or a
    repeated one stay, and take part in linking.
    """
    all_fps = stored(fingerprints(documents, shingle, key, text), "fingerprints")
    distinct = all_fps.groupBy("fp").agg(F.min(key).alias("least"))
    linked = connected_components(fingerprint_links(distinct, bits))
    grouped = distinct.join(linked.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = grouped.join(ids.hint("merge"), "component").select("fp", "component_id")
    return all_fps.join(labels.hint("merge"), "fp").select(key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
