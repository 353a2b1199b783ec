"""Secrets in texts, confirmed by their structure where they have one.

Patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Longer base64 and hex runs are decoded and reported only if they parse:
private keys by their nested lengths, and signed tokens by their header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from .spans import with_spans

KINDS = ("assign", "access", "hex")  # found by pattern
STRUCTURED = ("der_key", "ssh_key", "signed_token")  # found by decoding

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# a line of base64 or hex, and a line after it; line breaks may be written out as in JSON
_LINE = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)n)|(?<=\\n))[A-Za-z0-9+/_-]{48,}+={0,2}")
_NEXT = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)([A-Za-z0-9+/]++={0,2})")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++")


def _decoded(run: str) -> bytes | None:
    run = run.replace("=", "")
    if re.fullmatch(r"[0-9A-Fa-f]+", run):
        return bytes.fromhex(run) if len(run) % 2 == 0 else None
    try:
        return base64.b64decode(run.translate({45: "+", 95: "/"}) + "=" * (-len(run) % 4))
    except (binascii.Error, ValueError):
        return None


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) pairs of DER data whose lengths fill it exactly."""
    at, out = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size - 0x80
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide]), at + wide
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_der_key(data: bytes) -> bool:
    """Whether data is a private key: numbers alone (PKCS 1), an algorithm and a key (PKCS 8), or a curve's key."""
    outer = _fields(data) if data[:1] == b"\x30" else None
    inner = _fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or inner[0][0] != 0x02 or inner[0][1] not in (b"\x00", b"\x01"):
        return False
    tags = [t for t, _ in inner]
    if tags == [0x02] * 9:
        return True
    if tags[1:3] == [0x30, 0x04]:
        algorithm = _fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return len(tags) > 1 and tags[1] == 0x04 and len(inner[1][1]) >= 16 and all(t in (0xA0, 0xA1) for t in tags[2:])


def is_ssh_key(data: bytes) -> bool:
    """Whether data is an OpenSSH private key: a mark, then three fields with their lengths before them."""
    mark = b"openssh-key-v1\x00"
    if not data.startswith(mark):
        return False
    at = len(mark)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4])
    return at + 4 <= len(data)


def _is_signed_token(header: str, claims: str) -> bool:
    parts = [_decoded(header), _decoded(claims)]
    try:
        head, body = (json.loads(p) for p in parts if p is not None)
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _private_key(text: str, start: int, end: int) -> tuple[str | None, int]:
    """The kind and end of a private key that starts with the given line; without one, the end of the joined lines.

    A line is joined only after one as wide as the first. Where the key fills its
    last line, the line after it is text, so the lines are tried without it too.
    """
    lines, ends = [text[start:end]], [end]
    while len(lines[-1]) == len(lines[0]) and lines[-1][-1] != "=" and (m := _NEXT.match(text, ends[-1])) and len(m[1]) <= len(lines[0]):
        lines.append(m[1])
        ends.append(m.end())
    for n in sorted({len(lines), max(1, len(lines) - 1), 1}, reverse=True):
        data = _decoded("".join(lines[:n])) or b""
        for kind, test in (("der_key", is_der_key), ("ssh_key", is_ssh_key)):
            if test(data):
                return kind, ends[n - 1]
    return None, ends[-1]


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """Spans by start, then kind; the last field tells patterns (true) from decoded structures."""
    found = [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), True) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), True) for m in _HEX.finditer(text)]
    end = 0
    while m := _LINE.search(text, end):
        kind, end = _private_key(text, *m.span())
        if kind:
            found.append((kind, m.start(), end, False))
    found += [("signed_token", *m.span(), False) for m in _TOKEN.finditer(text) if _is_signed_token(m[1], m[2])]
    order = KINDS + STRUCTURED
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans``: the secrets of each whole text.

    Null and empty texts have none. Every row is scanned by itself, so repeated
    rows repeat their spans; other columns pass through.
    """
    return with_spans(documents, find_secrets, text)
