"""Fingerprints of documents from content-defined chunks.

A text is cut where a rolling gear hash of its last 32 bytes has certain zero bits, so an
insertion moves only the cuts around it. Cuts are normalised: up to the normal size more
bits must be zero, beyond it fewer, which keeps chunk sizes close together. The fingerprint
is the set of chunk digests, each with its chunk's length as weight.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import shuffle_partitions, store

#: Bytes of the shortest, normal and longest chunk; a length must fit one byte. Chunks of a
#: few words let texts of a single line have several, so that an edit leaves some of them.
SHORTEST, NORMAL, LONGEST = 12, 28, 255
_STRICT, _LOOSE = np.uint32(0xFC000000), np.uint32(0xC0000000)
_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)
_DIGEST = 4


def _cut_points(data: bytes) -> list[int]:
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # h covers 2, 4, ... 32 bytes after each turn
        shifted = h[:-width] << np.uint32(width)
        h = h.copy()
        h[width:] += shifted
    loose = np.flatnonzero(h & _LOOSE == 0) + 1
    strict = (h[loose - 1] & _STRICT == 0).tolist()
    cuts, start = [], 0
    for at, hard in zip([*loose.tolist(), len(data)], [*strict, True]):
        while at - start > LONGEST:
            start += LONGEST
            cuts.append(start)
        if at - start >= (SHORTEST if hard else NORMAL):
            cuts.append(at)
            start = at
    if start < len(data) or not cuts:
        cuts.append(len(data))
    return cuts


def chunk_set(data: bytes) -> dict[bytes, int]:
    """Digest and length of each distinct chunk of a text; an empty text has none."""
    out, start = {}, 0
    for end in _cut_points(data) if data else ():
        out[blake2b(data[start:end], digest_size=_DIGEST).digest()] = end - start
        start = end
    return out


def _entries(chunks: dict[bytes, int]) -> list[bytes]:
    return [k + bytes([n]) for k, n in sorted(chunks.items())]


def pack(chunks: dict[bytes, int]) -> str:
    return base64.b64encode(b"".join(_entries(chunks))).decode()


def difference(old: list[bytes], new: list[bytes]) -> bytes:
    """What turns the entries ``old`` into ``new``: a bit for each kept one, then the added ones."""
    kept = np.packbits(np.isin(old, new)).tobytes() if old else b""
    return kept + b"".join(sorted(set(new) - set(old)))


def changed(old: list[bytes], change: bytes) -> list[bytes]:
    """The entries that ``difference`` was taken to, in order."""
    bits = -(-len(old) // 8)
    kept = np.unpackbits(np.frombuffer(change[:bits], np.uint8), count=len(old))
    added = [change[i : i + _DIGEST + 1] for i in range(bits, len(change), _DIGEST + 1)]
    return sorted([x for x, keep in zip(old, kept) if keep] + added)


def unpack(fingerprint: str) -> dict[bytes, int]:
    data = base64.b64decode(fingerprint)
    return {data[i : i + _DIGEST]: data[i + _DIGEST] for i in range(0, len(data), _DIGEST + 1)}


def containment(a: dict[bytes, int], b: dict[bytes, int]) -> float:
    """Share of ``a``'s distinct chunk bytes that ``b`` has too; 1 if both are empty."""
    return sum(n for k, n in a.items() if k in b) / sum(a.values()) if a else float(not b)


def likeness(a: dict[bytes, int], b: dict[bytes, int]) -> float:
    """The smaller containment of the two directions: near 1 only if each holds the other."""
    return min(containment(a, b), containment(b, a))


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` of its text; null counts as empty."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [pack(chunk_set((x.as_py() or "").encode())) for x in batch["text"]]
            yield batch.append_column("fingerprint", pa.array(marks, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(add, f"{schema}, fingerprint string")


#: A comparison as it is stored: the edited fingerprint is only a change of the document's.
_STORED = "doc_id long, n_chars long, edited_digest binary, entries binary, change binary, near_edited double, near_next double"
_COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


class _Document:
    """A text with its chunks, which are found once although two comparisons need them."""

    def __init__(self, doc_id: int | None, text: bytes | None) -> None:
        self.doc_id, self.data = doc_id, text or b""
        self.text = self.data.decode("utf-8", "replace")
        self.chunks = chunk_set(self.data)

    def compared(self, following: _Document) -> tuple:
        n = len(self.text)
        edited = (self.text[: n - n // 3] + following.text[: n // 3]).encode()
        chunks = chunk_set(edited)
        entries = _entries(self.chunks)
        marks = b"".join(entries), difference(entries, _entries(chunks))
        return self.doc_id, n, sha256(edited).digest(), *marks, likeness(self.chunks, chunks), likeness(self.chunks, following.chunks)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "binary": pa.binary()}
    names, types = zip(*(x.split() for x in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stored comparisons with digests and fingerprints written out as text."""
    text = lambda entries: base64.b64encode(b"".join(entries)).decode()
    for batch in batches:
        rows = []
        for doc_id, n, digest, marks, change, *near in zip(*(x.to_pylist() for x in batch.columns)):
            entries = [marks[i : i + _DIGEST + 1] for i in range(0, len(marks), _DIGEST + 1)]
            rows.append((doc_id, n, digest.hex(), text(entries), text(changed(entries, change)), *near))
        yield _table(rows, _COMPARED)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints rate each document against an edit of it and against the next document.

    Documents stand in descending order of id (null last), the first following the last.
    The edited text has the last third of the characters replaced by as many from the
    start of the next document. Returns doc_id, n_chars, edited_sha256, both
    fingerprints, and the likeness of the document's fingerprint to the edited text's
    (``near_edited``) and to the next document's (``near_next``).

    The texts are shuffled once, into ranges of ids. Each task compares neighbours inside
    its range and leaves its first and last document for a second, small step, which
    compares across the ranges. Null texts count as empty; rows that repeat an id stand in
    order of their texts' hashes; a single document follows itself; an empty table gives
    an empty result. Other columns are ignored.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    ranges = whole.repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
    schema = f"{_STORED}, range int, head binary, tail binary"

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                document = _Document(doc_id, text.as_py())
                rows.append((None,) * 7 + (part, document.data, None) if last is None else last.compared(document) + (None,) * 3)
                last = document
            yield _table(rows, schema)
        if last is not None:
            yield _table([(last.doc_id, *(None,) * 6, part, None, last.data)], schema)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["tail"], batch["head"])
            yield _table([_Document(i, a.as_py()).compared(_Document(None, b.as_py())) for i, a, b in rows], _STORED)

    compared = store(ranges.mapInArrow(inside, schema), "fingerprints")
    heads = compared.where("head is not null").select("range", "head")
    after = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    following = heads.select(F.col("range").alias("tail_range"), after.alias("range")).join(heads, "range")
    tails = compared.where("tail is not null").select("doc_id", "tail", F.col("range").alias("tail_range"))
    ends = tails.join(following, "tail_range").select("doc_id", "tail", "head").mapInArrow(across, _STORED)
    return compared.where("range is null").select(*ends.columns).unionByName(ends).mapInArrow(_readable, _COMPARED)
