"""Byte-pair encoding of whole texts that encodes repeated content once.

A rolling hash cuts each text into chunks whose borders depend only on the
bytes nearby, so copies, near copies and shared passages yield equal chunks. A
worker keeps the ids of the chunks and words it has met, within a memory bound,
and encodes only new ones. A cut may fall inside a word, so the ids at each
chunk border are then repaired: the text around the border is encoded again,
from one sure token border to another, over a range that widens until its ends
agree with the ids on both sides.

The ids equal those of the tokenizers library for byte-level vocabularies,
which never merge across the border between a visible character and a space.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .text import NOT_SPACE, content_cuts, range_hashes, text_slices

# how byte-level vocabularies split a text before merging bytes
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# white space outside ASCII, in UTF-8: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000
_WIDE_SPACE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write a byte as itself where it is a printable
    character, and the others, in order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    tokens = [tokenizer.id_to_token(k) or "" for k in range(max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)]
    return [bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for t in tokens]


class ReusingEncoder:
    """Encodes texts, reusing the ids of chunks and words met before.

    ``chunk_bits`` sets the mean chunk length to 2**chunk_bits bytes. About
    ``words`` words and ``chunk_ids`` ids of chunks are remembered; beyond that
    they are encoded anew, which changes no result. Both are found by 64-bit
    hashes.
    """

    def __init__(self, path: str, chunk_bits: int = 12, words: int = 600_000, chunk_ids: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bytes = _token_bytes(self.tokenizer)
        self.widths = np.array([len(b) for b in self.bytes])
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.plain = self._ranked(len(special))
        self.chunk_bits, self.most_words, self.most_chunk_ids = chunk_bits, words, chunk_ids
        self.chunks: dict[int, np.ndarray] = {}
        self.held = 0
        self._forget()

    def _ranked(self, special: int):
        """A faster encoder of the same vocabulary, where ids follow the order of the merges."""
        model = json.loads(self.tokenizer.to_str())["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"].get(a + b, -1) for a, b in merges]
        if made != sorted(made) or len(made) + 256 + special != len(self.bytes):
            return lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        import tiktoken

        ranks = {self.bytes[k]: k for k in model["vocab"].values() if k < 256 + len(made)}
        return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Encodes new words and files their ids under their hashes."""
        # words that begin with a space keep their borders when put side by side
        safe = np.array([len(p) > 1 and p[0] == 32 and bool(NOT_SPACE[p[1]]) for p in pieces])
        order = np.concatenate([np.flatnonzero(safe), np.flatnonzero(~safe)])
        together = b"".join(pieces[k] for k in order[:safe.sum()])
        parts = [np.array(self.plain(together.decode()), dtype="<u4")]
        ends = np.cumsum([len(pieces[k]) for k in order[:safe.sum()]], dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.widths[parts[0]]), ends) + 1 if len(ends) else ends
        sizes = [np.diff(ends, prepend=0)]
        for k in order[safe.sum():]:
            parts.append(np.array(self.plain(pieces[k].decode()), dtype="<u4"))
            sizes.append([len(parts[-1])])
        size = np.concatenate(sizes).astype(np.int64)
        keys, at = keys[order], len(self.ids) + np.cumsum(size) - size
        by_key = np.argsort(keys)
        spots = np.searchsorted(self.keys, keys[by_key])
        self.ids = np.concatenate([self.ids, *parts])
        self.keys, self.at, self.size = (np.insert(old, spots, new[by_key]) for old, new in
                                         ((self.keys, keys), (self.at, at), (self.size, size)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie side by side, and the offset of each text's ids in them."""
        if len(data) == 0:
            return np.zeros(0, dtype="<u4"), np.zeros(len(offsets), dtype=np.int64)
        # a word takes the space before it; other white space stands alone, the last of a run apart
        space = ~NOT_SPACE[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = space[1:] & ~space[:-1] | ~space[1:] & space[:-1] & (data[:-1] != 32)
        last = np.zeros(len(data), dtype=bool)
        last[:-1] = space[:-1] & ~space[1:]
        stops = offsets[1:][offsets[1:] > 0] - 1
        last[stops] = False
        begins[:-1] |= last
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        hashes = range_hashes(data, starts, ends)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.most_words:
            self._forget()
        spots = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[spots] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            self._learn(keys[new], [data[starts[k]:ends[k]].tobytes() for k in first[new]])
            spots = np.searchsorted(self.keys, keys)
        sizes = self.size[spots][which]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.at[spots][which] - edges[:-1], sizes) + np.arange(edges[-1])]
        return ids, edges[np.searchsorted(starts, offsets)]

    def _odd(self, raw: bytes, offsets: np.ndarray) -> dict[int, np.ndarray]:
        """Texts with special tokens or rare white space, which the library encodes whole."""
        found = {m.start() for p in (self.special, _WIDE_SPACE) if p for m in p.finditer(raw)}
        rows = np.unique(np.searchsorted(offsets, sorted(found), side="right") - 1) if found else []
        return {int(k): np.array(self.tokenizer.encode(raw[offsets[k]:offsets[k + 1]].decode(), add_special_tokens=False).ids, dtype="<u4")
                for k in rows}

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Ids of each text, reusing words only."""
        odd = self._odd(data.tobytes(), offsets)
        ids, edges = self.encode(data, offsets)
        for k in range(len(offsets) - 1):
            yield odd[k] if k in odd else ids[edges[k]:edges[k + 1]]

    def encode_chunked(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Ids of each text, reusing chunks, and words in new chunks."""
        odd = self._odd(data.tobytes(), offsets)
        # a space between two visible characters always begins a token
        sure = np.flatnonzero((data[1:-1] == 32) & NOT_SPACE[data[:-2]] & NOT_SPACE[data[2:]]) + 1
        cuts = np.setdiff1d(content_cuts(data, self.chunk_bits), offsets)
        cuts = cuts[(data[cuts] & 0xC0) != 0x80]  # not inside a character
        borders = np.union1d(cuts, offsets)
        inside = np.diff(np.searchsorted(sure, borders)) > 0  # chunks with a sure border
        spots = np.searchsorted(borders, cuts)
        cuts = cuts[inside[spots - 1] & inside[np.minimum(spots, len(inside) - 1)]] if len(cuts) else cuts
        borders = np.union1d(cuts, offsets)
        hashes = range_hashes(data, borders[:-1], borders[1:])
        new = [k for k, h in enumerate(hashes.tolist()) if h not in self.chunks]
        new = list({int(hashes[k]): k for k in new}.values())
        if self.held > self.most_chunk_ids:
            self.chunks, self.held, new = {}, 0, list({h: k for k, h in enumerate(hashes.tolist())}.values())
        for k, ids in zip(new, self._encode_ranges(data, borders[:-1][new], borders[1:][new])):
            self.chunks[int(hashes[k])] = ids.copy()
            self.held += len(ids)
        # encode again around each cut: up to it, from it on, and across it
        low, high = (sure[np.searchsorted(sure, cuts) - 1], sure[np.searchsorted(sure, cuts)]) if len(cuts) else (cuts, cuts)
        tails, heads, across = (list(self._encode_ranges(data, a, b)) for a, b in ((low, cuts), (cuts, high), (low, high)))
        first, joint = np.searchsorted(borders, offsets), np.searchsorted(cuts, offsets)
        for k in range(len(offsets) - 1):
            if k in odd:
                yield odd[k]
                continue
            parts, agree = [self.chunks[h] for h in hashes[first[k]:first[k + 1]].tolist()], True
            out = parts[:1]
            for j, part in zip(range(joint[k], joint[k + 1]), parts[1:]):
                tail, head = len(tails[j]), len(heads[j])
                agree &= np.array_equal(out[-1][len(out[-1]) - tail:], tails[j]) and np.array_equal(part[:head], heads[j])
                out[-1] = out[-1][:len(out[-1]) - tail]
                out += [across[j], part[head:]]
            if not agree:  # widen to the whole text
                out = list(self._encode_ranges(data, offsets[k:k + 1], offsets[k + 1:k + 2]))
            yield np.concatenate(out) if out else np.zeros(0, dtype="<u4")

    def _encode_ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        ids, at = self.encode(data[np.repeat(starts - edges[:-1], ends - starts) + np.arange(edges[-1])], edges)
        return (ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> ReusingEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return ReusingEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id of a tokenizer file."""
    return _token_bytes(Tokenizer.from_file(path))


def decode(ids: list[int], table: list[bytes]) -> str:
    """The text that ids stand for, by the bytes of each id."""
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of each text as binary: little-endian 32-bit integers.

    ``path`` names the tokenizer file, readable on every machine. Texts are
    encoded where they are read, without a shuffle. A null or empty text has no
    ids; other columns, nulls and repeated rows pass through. An input column
    named like ``ids`` is replaced.
    """
    documents = documents.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                found = pa.array([ids.tobytes() for ids in encoder(path).encode_chunked(data, offsets)], type=pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, found], names=[*rows.schema.names, ids])

    return documents.mapInArrow(run, documents.selectExpr("*", f"cast('' as binary) as `{ids}`").schema)


def decode_documents(encoded: DataFrame, path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the text that each row's ids stand for; null ids give a null text."""
    encoded = encoded.drop(decoded)
    table = token_bytes(path)  # sent along, so that workers that only decode load no tokenizer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(np.frombuffer(i.as_buffer(), dtype="<u4").tolist(), table) if i.is_valid else None for i in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, decoded])

    return encoded.mapInArrow(run, encoded.selectExpr("*", f"'' as `{decoded}`").schema)


def token_digests(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per document: number of ids, and the SHA-256 of the ids in decimal and of the text they decode to."""
    table = token_bytes(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for found in batch.column(1):
                numbers = np.frombuffer(found.as_buffer(), dtype="<u4").tolist()
                out.append((len(numbers), hashlib.sha256(str(numbers)[1:-1].replace(" ", "").encode()).hexdigest(),
                            hashlib.sha256(decode(numbers, table).encode()).hexdigest()))
            columns = [pa.array(c, type=t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string()))] if out else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
