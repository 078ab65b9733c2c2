"""Drop lines that many documents repeat, incrementally and reversibly.

A ``LineIndex`` remembers which documents hold which line keys. All its parts are plain
tables:

- ``references``: one row per (key, document), the exact record;
- ``counts``: per key, in how many documents it occurs and the largest id among them;
- ``filters``: cuckoo filters, dealt out by shard, with a fingerprint of every counted key.

New documents first ask the filters. A key that its shard doesn't know is new for certain
and is simply appended; only the few others are looked up in the counts. Documents can be
deleted again: their references go, the counts of their keys are taken anew, and keys that
nobody holds any more leave the filters, which cuckoo filters allow and Bloom filters don't.
Shards that have grown to several filters are filled anew from the counts instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.tables import store

#: Shards of a new index. More keys than they are planned for get further filters.
SHARDS = 256
KEYS_PER_FILTER = 100_000
SLOTS = 4

KEY = ["k1", "k2"]
_COUNTS = "shard int, k1 long, k2 long, n long, last long"
_FILTERS = "shard int, part int, filter binary"


class CuckooFilter:
    """A set of 64-bit hashes, kept as 16-bit fingerprints in buckets of four slots.

    It takes, finds and deletes whole arrays of hashes. A member is always found; a
    stranger is taken for one about once in 8,000 times.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(3, int(np.ceil(np.log2(max(1, n) / SLOTS / 0.85))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def loads(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dumps(self) -> bytes:
        return self.table.tobytes()

    def room(self) -> int:
        """Keys that still fit before inserting gets hard."""
        return max(0, int(self.table.size * 0.85) - int(np.count_nonzero(self.table)))

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        mark = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return mark, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """A fingerprint's second bucket, found from either of the two."""
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 >> 9 & (len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, bucket = self._place(hashes)
        second = self._other(mark, bucket)
        return (self.table[bucket] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)

    def _fill(self, mark: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put fingerprints into free slots of their buckets; return those left over."""
        order = np.argsort(bucket, kind="stable")
        mark, bucket = mark[order], bucket[order]
        nth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        free = self.table[bucket] == 0
        fits = nth < free.sum(1)
        slot = (free & (free.cumsum(1) == nth[:, None] + 1)).argmax(1)
        self.table[bucket[fits], slot[fits]] = mark[fits]
        return mark[~fits], bucket[~fits]

    def insert(self, hashes: np.ndarray) -> None:
        mark, bucket = self._place(hashes)
        dice = np.random.default_rng(len(hashes))
        for _ in range(2000):
            mark, bucket = self._fill(mark, bucket)
            mark, bucket = self._fill(mark, self._other(mark, bucket))
            if not len(mark):
                return
            # both buckets are full: in one of them a newcomer takes the place of a resident
            bucket = np.where(dice.random(len(mark)) < 0.5, bucket, self._other(mark, bucket))
            full, who = np.unique(bucket, return_index=True)
            slot = dice.integers(0, SLOTS, len(full))
            moved = self.table[full, slot].copy()
            self.table[full, slot] = mark[who]
            mark = np.concatenate([moved, np.delete(mark, who)])
            bucket = np.concatenate([self._other(moved, full), np.delete(bucket, who)])
        raise RuntimeError("the cuckoo filter is too full")

    def delete(self, hashes: np.ndarray) -> None:
        """Take back hashes that were inserted."""
        mark, bucket = self._place(hashes)
        for m, *rows in zip(mark, bucket, self._other(mark, bucket)):
            held = [(row, slot) for row in rows for slot in np.flatnonzero(self.table[row] == m)]
            if held:
                self.table[held[0]] = 0


class LineIndex(NamedTuple):
    references: DataFrame
    counts: DataFrame
    filters: DataFrame


def empty_index(docs: DataFrame) -> LineIndex:
    new = docs.sparkSession.createDataFrame
    return LineIndex(new([], "k1 long, k2 long, doc_id long"), new([], _COUNTS), new([], _FILTERS))


def _keys(text: bytes | None, min_chars: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text and their keys; short lines have none."""
    lines = (text or b"").split(b"\n")
    keys: list[bytes | None] = []
    for line in lines:
        key = line.strip(b" \t\n\v\f\r").lower()
        long = len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)
        keys.append(blake2b(key, digest_size=16).digest() if long else None)
    return lines, keys


def line_references(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """One row (k1, k2, doc_id) per document and distinct key; rows without id have none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(_keys(t.as_py(), min_chars)[1]) - {None} for t in batch["text"]]
            keys = np.frombuffer(b"".join(k for ks in found for k in ks), np.int64).reshape(-1, 2)
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(ks) for ks in found])
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(ids.astype(np.int64))], ["k1", "k2", "doc_id"])

    whole = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return whole.mapInArrow(rows, "k1 long, k2 long, doc_id long")


def _count(references: DataFrame) -> DataFrame:
    once = references.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one"))
    shard = F.pmod(F.shiftright("k2", 20), F.lit(SHARDS)).cast("int").alias("shard")
    counts = once.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    return counts.select(shard, *KEY, "n", "last")


def _ask(keys: DataFrame, filters: DataFrame) -> DataFrame:
    """``keys`` with a column ``maybe``: whether a filter of their shard may know them."""

    def ask(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        maybe = np.zeros(len(new), bool)
        for data in held["filter"]:
            maybe |= CuckooFilter.loads(data).contains(new["k1"].to_numpy())
        return new.assign(maybe=maybe)

    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(ask, f"{_COUNTS}, maybe boolean")


def _update(filters: DataFrame, keys: DataFrame, delete: bool = False) -> DataFrame:
    """The filters after adding, or deleting, the hashes k1 of ``keys``.

    Deleting takes shards of one filter: of several, the wrong one may seem to hold a key.
    """

    def update(held: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        parts = [CuckooFilter.loads(x) for x in held.sort_values("part")["filter"]]
        left = new["k1"].to_numpy()
        for part in parts:
            if delete:
                part.delete(left)
            else:
                room = part.room()
                part.insert(left[:room])
                left = left[room:]
        if len(left) and not delete:
            parts.append(CuckooFilter.sized(max(KEYS_PER_FILTER // 16, len(left) * 2)))
            parts[-1].insert(left)
        shard = int((held if len(held) else new)["shard"].iloc[0])
        return pd.DataFrame({"shard": shard, "part": range(len(parts)), "filter": [x.dumps() for x in parts]})

    return filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(update, _FILTERS)


def add_references(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index with more documents. Ids must not be in it yet."""
    asked = store(_ask(_count(references), index.filters), "lines-asked")
    maybe = asked.where("maybe").drop("maybe")
    old = index.counts.join(maybe.select(*KEY), KEY, "left_semi")
    both = old.select(*index.counts.columns).unionByName(maybe).groupBy("shard", *KEY)
    merged = both.agg(F.sum("n").alias("n"), F.max("last").alias("last"), F.count("*").alias("parts"))
    merged = store(merged, "lines-merged")
    unknown = asked.where("not maybe").drop("maybe")
    kept = index.counts.join(merged.select(*KEY), KEY, "left_anti").select(*index.counts.columns)
    counts = kept.unionByName(unknown).unionByName(merged.drop("parts"))
    new = unknown.unionByName(merged.where("parts = 1").drop("parts"))
    return LineIndex(
        index.references.unionByName(references),
        store(counts, "lines-counts"),
        store(_update(index.filters, new), "lines-filters"),
    )


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``ids`` (doc_id) had never been added."""
    ids = ids.select("doc_id").distinct()
    touched = index.references.join(ids, "doc_id", "left_semi").select(*KEY).distinct()
    references = store(index.references.join(ids, "doc_id", "left_anti").select(*KEY, "doc_id"), "lines-references")
    recount = store(_count(references.join(touched, KEY, "left_semi")), "lines-recount")
    before = index.counts.join(touched, KEY, "left_semi").select(*index.counts.columns)
    gone = before.join(recount.select(*KEY), KEY, "left_anti").select(*index.counts.columns)
    counts = index.counts.join(touched, KEY, "left_anti").select(*index.counts.columns).unionByName(recount)
    counts = store(counts, "lines-counts")
    several = index.filters.where("part > 0").select("shard").distinct().join(gone, "shard", "left_semi")
    single = index.filters.join(several, "shard", "left_anti").select(*index.filters.columns)
    shrunk = _update(single, gone.join(several, "shard", "left_anti"), delete=True)
    rebuilt = _update(index.filters.where("false"), counts.join(several, "shard", "left_semi"))
    return LineIndex(references, counts, store(shrunk.unionByName(rebuilt), "lines-filters"))


def index_lines(docs: DataFrame, min_chars: int = 20, increments: int = 2) -> LineIndex:
    """An index of all documents, added in ``increments`` parts of about equal size."""
    references = store(line_references(docs, min_chars), "lines-references")
    index = empty_index(docs)
    for turn in range(increments):
        index = add_references(index, references.where(F.pmod(F.xxhash64("doc_id"), F.lit(increments)) == turn))
    return index


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Each document without the lines that ``min_documents`` or more documents hold.

    A line's key is the line stripped of white space at both ends, A-Z in lower case; keys
    of under ``min_chars`` characters never count. The document with the largest id keeps
    a repeated line, every time it has it. Returns doc_id, n_lines, n_dropped and the kept
    text. A null or empty text has one empty line. Rows without id keep all lines and
    count for nobody. Rows that repeat an id count as one document. An empty table gives
    an empty result; other columns are ignored.
    """
    repeated = index.counts.where(F.col("n") >= min_documents).select(*KEY, "last")
    hits = index.references.join(repeated, KEY).where("doc_id <> last")
    drops = hits.groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("drops"))
    drops = drops.select("doc_id", F.col("drops.k1").alias("k1"), F.col("drops.k2").alias("k2"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, texts = [], [], []
            for text, k1, k2 in zip(*(batch[c] for c in ("text", "k1", "k2"))):
                text = text.as_py() or b""
                if k1.is_valid:
                    pairs = np.stack([x.values.to_numpy() for x in (k1, k2)], 1)
                    gone = {row.tobytes() for row in pairs}
                    lines, keys = _keys(text, min_chars)
                    kept = [line for line, key in zip(lines, keys) if key not in gone]
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                    texts.append(b"\n".join(kept))
                else:
                    n_lines.append(text.count(b"\n") + 1)
                    n_dropped.append(0)
                    texts.append(text)
            columns = [batch["doc_id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "text"])

    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    cleaned = whole.join(drops, "doc_id", "left").mapInArrow(clean, "doc_id long, n_lines long, n_dropped long, text binary")
    return cleaned.withColumn("text", F.col("text").cast("string"))
