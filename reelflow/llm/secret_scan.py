"""Find secrets in texts: keywords first, regular expressions only where one stands.

One Aho-Corasick pass over a text finds every keyword. At each hit the expression of that
keyword is tried at that place only. Tokens that carry a checksum are kept only if it
fits. Long hexadecimal runs have no keyword and are searched for directly.

All work is done on bytes, one character per byte, since every expression is plain ASCII;
positions are turned into code points at the end.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "github", "npm")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_GITHUB = re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
_NPM = re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])")

#: Keyword in lower case, the kind of secret that it begins.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm",
}
_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "github": _GITHUB, "npm": _NPM}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def checksum_fits(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the 30 between prefix and them."""
    body, given, value = token[4:-6], token[-6:], 0
    for letter in given:
        value = value * 62 + _BASE62.index(letter)
    return value == zlib.crc32(body.encode())


def _accept(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[1]) >= 6
    return len(found[0]) >= 20 if kind == "access" else checksum_fits(found[0])


def _code_points(text: bytes, places: set[int]) -> dict[int, int]:
    """How many code points lie before each place; every part of the text is decoded once."""
    found, at, before = {}, 0, 0
    for place in sorted(places):
        before += len(text[at:place].decode("utf-8", "replace"))
        found[place], at = before, place
    return found


class Scanner:
    def __init__(self) -> None:
        self.words = ahocorasick.Automaton()
        for word, kind in KEYWORDS.items():
            self.words.add_word(word, (len(word), kind))
        self.words.make_automaton()

    def scan(self, text: bytes) -> list[Span]:
        """Spans of all secrets by start, then kind, in code points with the end exclusive.

        Matches of a kind never overlap; the leftmost counts, and one that fails its check
        still covers its place.
        """
        plain = text.decode("latin-1")
        spans = [Span(m.start(), KINDS.index("hex"), m.end()) for m in _HEX.finditer(plain)]
        covered = dict.fromkeys(_PATTERNS, 0)
        hits = sorted((end - size + 1, kind) for end, (size, kind) in self.words.iter(text.lower().decode("latin-1")))
        for start, kind in hits:
            if start >= covered[kind] and (found := _PATTERNS[kind].match(plain, start)):
                covered[kind] = found.end()
                if _accept(kind, found):
                    spans.append(Span(start, KINDS.index(kind), found.end()))
        if spans and not text.isascii():
            place = _code_points(text, {i for s in spans for i in (s.start, s.end)})
            spans = [Span(place[s.start], s.kind, place[s.end]) for s in spans]
        return sorted(spans)


_SPANS = "array<struct<kind:string, start:long, end:long>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``: kind, start and end of every secret in the whole text, in order.

    Kinds: ``assign`` (a password, secret, token or API key given a value), ``access``
    (access key ids), ``hex`` (long hexadecimal runs), and ``github`` and ``npm`` (tokens
    whose checksum fits). Null and empty texts have none. Every row has its own result,
    also where ids repeat; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in scanner.scan(t.as_py() or b"")] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "secrets"])

    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return whole.mapInArrow(rows, f"doc_id long, secrets {_SPANS}")
