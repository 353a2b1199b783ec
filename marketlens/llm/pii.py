"""Personal data in texts: patterns, and a skip-chain random field for repeated mentions.

Patterns with checks find e-mail and IP addresses, card and phone numbers. Other
mentions of the same data are incomplete: a phone number without its country
code, or the name part of an address. They become nodes of a conditional random
field together with the found spans. Neighbours in the text share a factor, and
so do distant mentions with the same final digits or the same name part. Loopy
message passing then carries a label from the sure mentions to the others.

The factors are estimated apart from each other (piecewise), from the spans that
the patterns find in all documents: how often a shape has each label, and how
often neighbours and linked mentions agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import with_spans
from .text import text_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])")
_DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left. Going out from each @ keeps long texts without spaces linear."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _NAME.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Checked pattern matches, by kind and start."""
    found = [("email", *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _shape(mention: str) -> str | None:
    """How many digits and groups of them a number has, and the signs between them; nothing for other mentions.

    Only numbers can be open without a link, so other shapes tell nothing. With 7
    to 15 digits and five signs there are fewer than 9 * 15 * 32 shapes.
    """
    if not _NUMBER.fullmatch(mention):
        return None
    groups = re.findall(r"[0-9]+", mention)
    return f"{sum(map(len, groups))},{len(groups)},{''.join(s for s in ' ().-' if s in mention)}"


def _mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int, int, str]]:
    """Nodes in text order: start, end, label (-1 if open), and the key that links them."""
    nodes = [(a, b, LABELS.index(kind), text[a:b].partition("@")[0].lower() if kind == "email" else _digits(text[a:b])[-7:]) for kind, a, b in found]
    names = {key for _, _, label, key in nodes if label == 1 and len(key) >= 4 and re.search(r"[^a-z]", key)}
    phones = {key for _, _, label, key in nodes if label == 4}
    taken = np.zeros(len(text) + 1, dtype=bool)
    for a, b, _, _ in nodes:
        taken[a:b] = True
    more = [(*m.span(), _digits(m[0])[-7:]) for m in _NUMBER.finditer(text)] if phones else []
    more += [(*m.span(), m[0].lower()) for m in _NAME.finditer(text) if m[0].lower() in names] if names else []
    nodes += [(a, b, -1, key) for a, b, key in more if not taken[a:b].any()]
    return sorted(nodes)


def _edges(nodes: list[tuple[int, int, int, str]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours, and each mention with the last one before it that has the same key."""
    last: dict[str, int] = {}
    skips = []
    for k, (_, _, _, key) in enumerate(nodes):
        if key in last:
            skips.append((last[key], k))
        last[key] = k
    return [(k, k + 1) for k in range(len(nodes) - 1)], skips


class Field:
    """The factors, as logarithms: labels by shape, and label pairs of neighbours and of linked mentions."""

    def __init__(self, counts: dict[str, int], smoothing: float = 1.0, agreement: float = 20.0):
        """Starts every count at ``smoothing``, and linked mentions with ``agreement`` more where both have one label."""
        size = len(LABELS)
        self.shapes: dict[str, np.ndarray] = {}
        self.chain, self.skip = np.full((size, size), smoothing), smoothing + agreement * np.eye(size)
        for name, n in counts.items():
            part, a, rest = name.split("|", 2)
            if part == "shape":
                self.shapes.setdefault(rest, np.full(size, smoothing))[int(a)] += n
            else:
                (self.chain if part == "chain" else self.skip)[int(a), int(rest)] += n
        self.shapes = {k: np.log(v / v.sum()) for k, v in self.shapes.items()}
        self.unknown = np.log(np.full(size, 1 / size))
        # relative to chance, so that the frequency of a label counts once
        self.chain, self.skip = (np.log(m * m.sum() / np.outer(m.sum(axis=1), m.sum(axis=0))) for m in (self.chain, (self.skip + self.skip.T) / 2))

    def labels(self, text: str, nodes: list[tuple[int, int, int, str]], rounds: int = 30) -> np.ndarray:
        """The likeliest label of each node after loopy message passing."""
        local = np.array([self.shapes.get(_shape(text[a:b]), self.unknown) if label < 0 else np.where(np.arange(len(LABELS)) == label, 0.0, -30.0)
                          for a, b, label, _ in nodes])
        chain, skip = _edges(nodes)
        pairs = np.array(chain + skip, dtype=np.int64).reshape(-1, 2)
        factors = np.concatenate([np.repeat(m[None], len(e), axis=0) for m, e in ((self.chain, chain), (self.skip, skip))])
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        factors = np.concatenate([factors, factors.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(rounds):
            belief = local.copy()
            np.add.at(belief, target, messages)
            new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + factors, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            change = np.abs(new - messages).max(initial=0)
            messages = (messages + new) / 2
            if change < 1e-3:
                break
        belief = local.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


def fit_field(documents: DataFrame, text: str = "text") -> Field:
    """Counts labels, neighbours and linked mentions over all documents.

    Open mentions count as unlabelled shapes only where nothing links them. The
    result is small whatever the corpus: one count for each label and shape of a
    number, and for each pair of labels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for rows, _, _ in text_slices(batch, text):
                for t in rows.column(0).to_pylist():
                    found = find_patterns(t) if t else []
                    if not found:
                        continue
                    nodes = _mentions(t, found)
                    chain, skip = _edges(nodes)
                    linked = {k for e in skip for k in e}
                    counts.update(f"shape|{max(0, label)}|{shape}" for k, (a, b, label, _) in enumerate(nodes)
                                  if (label > 0 or k not in linked) and (shape := _shape(t[a:b])))
                    for name, edges in (("chain", chain), ("skip", skip)):
                        counts.update(f"{name}|{nodes[a][2]}|{nodes[b][2]}" for a, b in edges if nodes[a][2] > 0 and nodes[b][2] > 0)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["name", "n"])

    rows = documents.select(text).mapInArrow(run, "name string, n long").groupBy("name").agg(F.sum("n").alias("n"))
    return Field({r.name: r.n for r in rows.collect()})


def find_personal_data(text: str, field: Field) -> list[tuple[str, int, int, bool]]:
    """Spans by kind and start; the last field tells patterns (true) from mentions that the field labels."""
    found = find_patterns(text)
    out = [(*s, True) for s in found]
    nodes = _mentions(text, found) if found else []
    if any(label < 0 for _, _, label, _ in nodes):
        out += [(LABELS[new], a, b, False) for (a, b, label, _), new in zip(nodes, field.labels(text, nodes)) if label < 0 and new]
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def scan_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans``: the personal data of each whole text.

    Null and empty texts have none. The field is fitted on all given documents.
    Repeated rows repeat their spans; other columns pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_field(documents, text))
    return with_spans(documents, lambda t: find_personal_data(t, shared.value), text)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replaces each range of personal data by its kind in angle brackets; overlapping ranges become one."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_field(documents, text))

    def masked(t: str | None) -> str | None:
        spans = sorted((s[1:3] + s[:1] for s in find_personal_data(t, shared.value)), key=lambda s: (s[0], -s[1])) if t else []
        out, end = [], 0
        for a, b, kind in spans:
            if a >= end:
                out += [t[end:a], f"<{kind}>"]
            end = max(end, b)
        return "".join([*out, t[end:]]) if spans else t

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch, text):
                at = rows.schema.get_field_index(text)
                yield rows.set_column(at, rows.schema.field(at), pa.array(map(masked, rows.column(at).to_pylist()), rows.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
