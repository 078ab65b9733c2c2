"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IP addresses, dates and the local
parts of e-mail addresses are found and validated. Each is read as a number within its
format and permuted there by a keyed Feistel network. Equal values get equal pseudonyms in
every document, so links between documents survive, and whoever has the key can turn them
back. Card numbers keep the digits that name their issuer. Dates with slashes are read as
day/month or, where that is no date, as month/day. As in any permutation, a value in a
format of N values stays as it is with probability 1/N.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099

_NUMBER = re.compile(
    r"""(?P<date>(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./])\d{2}([./])\d{2}\2\d{4}(?![\d/]))
    |(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d))
    |(?P<phone>\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})(?:[ -]?\d{2,4}){2,3}(?!\d)|\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-]))
    |(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))""",
    re.VERBOSE | re.ASCII,
)
#: Digits in which a card number may stand, with other numbers beside it.
_DIGITS = re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,}(?![\w-])", re.ASCII)
#: First digits and lengths of the large card issuers' numbers.
ISSUERS = (
    (r"4", (13, 16, 19)),
    (r"5[1-5]|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720", (16,)),
    (r"3[47]", (15,)),
    (r"30[0-5]|3[689]", (14,)),
    (r"6011|64[4-9]|65|62|352[89]|35[3-8]\d", (16, 17, 18, 19)),
)
#: Digits of the groups in which card numbers are written, besides a single one.
CARD_LAYOUTS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3))
#: What the local part of an e-mail address may hold besides letters and digits.
LOCAL_SIGNS = "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", re.ASCII)


class Found(NamedTuple):
    start: int
    end: int
    kind: str


def permute(x: int, size: int, key: bytes, backwards: bool = False) -> int:
    """A keyed permutation of 0 ... size - 1: a Feistel network, walked until it is in range."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8 + 1

    def scramble(turn: int, part: int) -> int:
        digest = blake2b(turn.to_bytes(1, "big") + part.to_bytes(width, "big"), key=key, digest_size=32).digest()
        return int.from_bytes(digest, "big") & mask

    while True:
        left, right = x >> half, x & mask
        if backwards:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ scramble(turn, left), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ scramble(turn, right)
        x = left << half | right
        if x < size:
            return x


def _luhn(digits: str) -> int:
    """What the digits' checksum lacks to a multiple of ten."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _with_digits(form: str, digits: str) -> str:
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), form)


def _day(text: str, month_first: bool = False) -> date | None:
    parts = [int(x) for x in re.split(r"[-./]", text)]
    if month_first:
        parts[:2] = parts[1::-1]
    try:
        day = date(*parts) if "-" in text else date(*reversed(parts))
    except ValueError:
        return None
    return day if 0 <= (day - FIRST_DAY).days < DAYS else None


@cache
def _late_days() -> list[date]:
    """The days after a month's twelfth, which can't be mistaken for day/month as month/day."""
    return [day for i in range(DAYS) if (day := FIRST_DAY + timedelta(i)).day > 12]


@cache
def _like(c: str) -> str:
    """The characters that may stand for ``c``: digits, or letters of its case in its part of Unicode."""
    if not c.isalnum():
        return c
    part = range(ord(c) & ~127, (ord(c) | 127) + 1)
    return "".join(x for x in map(chr, part) if x.isalnum() and (x.isdigit(), x.isupper(), x.islower()) == (c.isdigit(), c.isupper(), c.islower()))


def _valid(kind: str, text: str) -> bool:
    if kind == "date":
        return _day(text) is not None or "/" in text and _day(text, month_first=True) is not None
    return kind != "ip" or all(int(x) < 256 for x in text.split("."))


def _issuer(digits: str) -> str | None:
    """The first digits by which a card number names its issuer, or "" if it names none of ``ISSUERS``.

    None if the digits are no card number. Without a known issuer only 16 digits are one.
    """
    if len(digits) < 13 or _luhn(digits) != 0:
        return None
    for first, lengths in ISSUERS:
        if len(digits) in lengths and (found := re.match(first, digits)):
            return found[0]
    return "" if len(digits) == 16 else None


def _cards(text: str, start: int, end: int) -> list[Found]:
    """The card numbers in a run of digits.

    A number is one group of digits, or several in a layout that cards use and with a known
    issuer. Beside a number
    in several groups, other groups are short or belong to a card, too: in a plain list of
    numbers of like length, some would add up to a valid card number by chance.
    """
    groups = [(m.start(), m.end()) for m in re.compile(r"\d+", re.ASCII).finditer(text, start, end)]
    sizes = [b - a for a, b in groups]
    spans = {}
    for i in range(len(groups)):
        for n in (1, *(len(x) for x in CARD_LAYOUTS if tuple(sizes[i : i + len(x)]) == x)):
            issuer = _issuer("".join(text[a:b] for a, b in groups[i : i + n]))
            if issuer or issuer == "" and n == 1:
                spans[i] = i + n
    ends = set(spans.values())
    apart = lambda i: not 0 <= i < len(groups) or sizes[i] < 4 or sizes[i] > 12
    sure = [(i, j) for i, j in spans.items() if j == i + 1 or (apart(i - 1) or i in ends) and (apart(j) or j in spans)]
    return [Found(groups[i][0], groups[j - 1][1], "card") for i, j in sure]


def find_personal_data(text: str) -> list[Found]:
    """Validated personal data in a text, in order and without overlaps."""
    found, at = [], text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start and (text[start - 1].isalnum() or text[start - 1] in LOCAL_SIGNS):
                start -= 1
            if start < at:
                found.append(Found(start, domain.end(), "email"))
        at = text.find("@", at + 1)
    numbers = [Found(m.start(), m.end(), m.lastgroup) for m in _NUMBER.finditer(text) if _valid(m.lastgroup, m[0])]
    cards = [x for m in _DIGITS.finditer(text) for x in _cards(text, *m.span())]
    for x in numbers + cards:
        at = bisect(found, x)
        if not (at and found[at - 1].end > x.start or at < len(found) and found[at].start < x.end):
            found.insert(at, x)
    return found


def pseudonym(kind: str, text: str, key: bytes, backwards: bool = False) -> str:
    """The value of the same kind and format that stands for ``text``."""
    key = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "date" and _day(text) is None:
        days = _late_days()
        day = days[permute(bisect_left(days, _day(text, month_first=True)), len(days), key, backwards)]
        return day.strftime("%m/%d/%Y")
    if kind == "date":
        day = FIRST_DAY + timedelta(permute((_day(text) - FIRST_DAY).days, DAYS, key, backwards))
        return day.isoformat() if "-" in text else day.strftime(f"%d{text[2]}%m{text[2]}%Y")
    if kind == "ip":
        number = permute(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key, backwards)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "email":
        local, domain = text.split("@")
        alphabets = [_like(c) for c in local]
        number, size = 0, 1
        for c, letters in zip(local, alphabets):
            number, size = number * len(letters) + letters.index(c), size * len(letters)
        number, out = permute(number, size, key, backwards), []
        for letters in reversed(alphabets):
            number, left = divmod(number, len(letters))
            out.append(letters[left])
        return "".join(reversed(out)) + "@" + domain
    digits = re.sub(r"\D", "", text)
    kept = len(_issuer(digits)) if kind == "card" else len(digits) - 10 if kind == "phone" and len(digits) > 10 else 0
    body = digits[kept : -1 if kind == "card" else None]
    while True:
        body = f"{permute(int(body), 10 ** len(body), key, backwards):0{len(body)}d}"
        if kind != "card":
            return _with_digits(text, digits[:kept] + body)
        card = digits[:kept] + body
        card += str(_luhn(card + "0"))
        if len(_issuer(card)) == kept:  # else go on, so that cards without issuer stay among themselves
            return _with_digits(text, card)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Every document with its personal data replaced: doc_id, text, n_replaced, kinds.

    ``kinds`` lists the kinds found, in text order. ``key`` (up to 64 bytes) decides the
    pseudonyms; keep it as secret as the data. Null texts stay null. Every row has its own
    result, also where ids repeat; other columns are ignored.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds = [], []
            for text in batch["text"].to_pylist():
                found = find_personal_data(text) if text else []
                pieces, at = [], 0
                for x in found:
                    pieces += [text[at : x.start], pseudonym(x.kind, text[x.start : x.end], key)]
                    at = x.end
                texts.append("".join(pieces) + text[at:] if found else text)
                kinds.append([x.kind for x in found])
            columns = [batch["doc_id"], pa.array(texts, pa.string()), pa.array(map(len, kinds), pa.int64()), pa.array(kinds, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_replaced", "kinds"])

    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return whole.mapInArrow(replace, "doc_id long, text string, n_replaced long, kinds array<string>")
