"""Find benchmark passages in a corpus, paraphrased ones included, by latent semantics.

Passages of all documents form a TF-IDF matrix over the benchmark's words. A distributed
randomised SVD of it gives every word a place in a latent space, in which windows of the
documents are compared with the benchmark's items by cosine. A window holds only a part of
a long item, so items are also cut into passages that are compared one by one. What comes
close is checked word by word: most of the item, and enough of its answer, must appear in
order. Items that stand in a document word for word are found by their first words, however
plain their vocabulary is.

Benchmarks of any size are searched in blocks of about ``PASSAGES_PER_SCAN`` passages, which
bounds what each task holds; every block is compared with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.text import text_blocks, words

PASSAGES_PER_SCAN = 256
#: Words of a passage and of a search window, and between the starts of two windows.
PASSAGE, STEP = 32, 8
#: Words of the benchmark that a passage needs to enter the matrix or the search.
LEAST_WORDS = 3
#: First words by which verbatim copies are found; shorter items are only searched by meaning.
FIRST_WORDS = 5
#: Latent dimensions beyond one per passage of an item.
SPARE_DIMENSIONS = 32
#: How much the items weigh in the matrix against all passages of the corpus together.
ITEMS_WEIGHT = 10
#: Partial sums of the matrix product that are added at once.
FAN_IN = 1000


class Items(NamedTuple):
    """A block of the benchmark: ids, the word hashes of each item, and its vocabulary."""

    ids: list
    words: list[np.ndarray]
    passages: list[list[np.ndarray]]  # the words of each item, cut into about PASSAGE words
    vocabulary: np.ndarray  # sorted hashes
    filter: np.ndarray  # whether a vocabulary word has these low 16 bits


class Hits(NamedTuple):
    """Vocabulary words in a block of texts: which word of the block, which vocabulary entry."""

    at: np.ndarray
    word: np.ndarray


def _items(rows: pd.DataFrame) -> Items:
    found = []
    for _, data, offsets in text_blocks(pa.array([x or "" for x in rows["text"]], pa.string())):
        h, first = words(data, offsets)
        found += [h[a:b] for a, b in zip(first[:-1], first[1:])]
    vocabulary = np.unique(np.concatenate(found))
    low = np.zeros(1 << 16, bool)
    low[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    passages = [np.array_split(x, max(1, round(len(x) / PASSAGE))) for x in found]
    return Items(rows["item_id"].tolist(), found, passages, vocabulary, low)


def _hits(hashes: np.ndarray, items: Items) -> Hits:
    at = np.flatnonzero(items.filter[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    word = np.minimum(np.searchsorted(items.vocabulary, hashes[at]), len(items.vocabulary) - 1)
    real = items.vocabulary[word] == hashes[at]
    return Hits(at[real], word[real])


def _spans(at: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """For words ``at`` of a block, the number of their stretch of ``length`` words, and how many there are."""
    n = np.diff(first)
    per_text = -(-n // length) + PASSAGE // length  # a gap, so that windows end with their text
    before = np.concatenate([[0], np.cumsum(per_text)])
    text = np.searchsorted(first, at, "right") - 1
    return before[text] + (at - first[text]) // length, int((-(-n // length)).sum())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            yield batch, row, *words(data, offsets)


def _idf(texts: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequency over all passages. Common words weigh little, but none is left out:
    an item may consist of nothing else."""
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for _, _, hashes, first in _blocks(batches):
            hits = _hits(hashes, items)
            passage, n = _spans(hits.at, first, PASSAGE)
            once = np.unique(passage * size + hits.word) % size
            total += np.append(np.bincount(once, minlength=size), n)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "n"])

    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size + 1)
    total[counts["word"]] = counts["n"]
    n = max(1.0, total[-1])
    return np.maximum(np.log((n + 1) / (total[:-1] + 1)), 1e-3).astype(np.float32)


def _sums(table: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each stretch of ``n`` entries of ``row`` from ``start``, the sum of those rows of ``table``."""
    order = np.argsort(-n, kind="stable")
    start, n, total = start[order], -n[order], np.zeros((len(n), table.shape[1]), np.float32)
    for i in range(-n[0] if len(n) else 0):
        some = np.searchsorted(n, -i)
        total[:some] += table[row[start[:some] + i]]
    out = np.empty_like(total)
    out[order] = total
    return out


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(x, np.float32) for x in parts["row"]], axis=0, dtype=np.float64)
    return pd.DataFrame({"word": parts["word"].iloc[:1], "part": parts["part"].iloc[:1] // FAN_IN, "row": [total.astype(np.float32).tobytes()]})


def latent_space(texts: DataFrame, items: Items, idf: np.ndarray) -> np.ndarray:
    """A place in latent space for each vocabulary word: right singular vectors of the matrix.

    The matrix A has a row for each passage with enough words of the benchmark. Every task adds
    up its share of A'(A G) for one random matrix G; the sum and G give the leading
    singular vectors without a second look at the corpus. The items are rows too and weigh
    more than all passages, so the space keeps what tells them apart.
    """
    size = len(items.vocabulary)
    passages = [x for item in items.passages for x in item]
    width = min(size, len(passages) + SPARE_DIMENSIONS)
    random = np.random.default_rng(3).standard_normal((size, width)).astype(np.float32)
    weighted = random * idf[:, None]

    def multiply(word: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words and their rows of A'(A G), for entries sorted by row."""
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        n = np.diff(starts, append=len(row))
        y = _sums(weighted, word, starts, n)
        order = np.argsort(word, kind="stable")
        own, begin, times = np.unique(word[order], return_index=True, return_counts=True)
        return own, _sums(y, np.repeat(np.arange(len(n)), n)[order], begin, times) * idf[own, None]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, width), np.float32)  # the last row: squares of all entries
        for _, _, hashes, first in _blocks(batches):
            at, word = _hits(hashes, items)
            passage, _ = _spans(at, first, PASSAGE)
            _, which, n = np.unique(passage, return_inverse=True, return_counts=True)
            dense = n[which] >= LEAST_WORDS
            if dense.any():
                own, rows = multiply(word[dense], passage[dense])
                total[own] += rows
                total[-1, 0] += (idf[word[dense]] ** 2).sum()
        own = np.flatnonzero(total.any(1))
        part = np.full(len(own), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(part), pa.array([x.tobytes() for x in total[own]], pa.binary())], ["word", "part", "row"])

    schema = "word long, part long, row binary"
    parts = texts.mapInArrow(partial, schema).withColumn("group", F.floor(F.col("part") / FAN_IN))
    sums = parts.groupBy("word", "group").applyInPandas(_add, schema).groupBy("word").applyInPandas(_add, schema).toPandas()
    product = np.zeros((size + 1, width))
    for word, row in zip(sums["word"], sums["row"]):
        product[word] = np.frombuffer(row, np.float32)
    own = [np.searchsorted(items.vocabulary, x) for x in passages]
    word, row = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
    if not len(word):
        return np.zeros((size, 1), np.float32)
    some, rows = multiply(word, row)
    product[some] += rows * max(1.0, ITEMS_WEIGHT * product[-1, 0] / (idf[word] ** 2).sum())
    product = product[:-1]
    core = random.T.astype(float) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-9
    left, _, _ = np.linalg.svd(product @ vectors[:, good] / np.sqrt(values[good]), full_matrices=False)
    return left.astype(np.float32)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of cells at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row, full = (1 << len(item)) - 1, (1 << len(item)) - 1
    for word in text.tolist():
        if match := places.get(word):
            both = row & match
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


class Verbatim:
    """Finds items that stand in texts word for word."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        self.long = [i for i, x in enumerate(items) if len(x) >= FIRST_WORDS]
        starts = np.array([self._runs(items[i][:FIRST_WORDS])[0] for i in self.long], np.uint64)
        order = np.argsort(starts, kind="stable")
        self.starts, self.long = starts[order], [self.long[i] for i in order]
        self.low = np.zeros(1 << 16, bool)
        self.low[(starts & np.uint64(0xFFFF)).astype(np.int64)] = True

    @staticmethod
    def _runs(hashes: np.ndarray) -> np.ndarray:
        """A hash of every ``FIRST_WORDS`` words in a row."""
        runs = np.zeros(max(0, len(hashes) - FIRST_WORDS + 1), np.uint64)
        for i in range(FIRST_WORDS):
            runs = (runs + hashes[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(32)
        return runs

    def find(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) of every copy in a block of texts, given its word hashes."""
        runs = self._runs(hashes)
        at = np.flatnonzero(self.low[(runs & np.uint64(0xFFFF)).astype(np.int64)])
        a, b = (np.searchsorted(self.starts, runs[at], side) for side in ("left", "right"))
        for start, i, j in zip(at[a < b].tolist(), a[a < b].tolist(), b[a < b].tolist()):
            text = int(np.searchsorted(first, start, "right")) - 1
            for item in self.long[i:j]:
                end = start + len(self.items[item])
                if end <= first[text + 1] and np.array_equal(hashes[start:end], self.items[item]):
                    yield text, item


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, cosine: float = 0.45, least_share: float = 0.6, answer_share: float = 0.5
) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, cosine, share.

    ``cosine`` is that of a window of the document and the item or one of its passages, and
    1 for verbatim copies. ``share`` is the part of the item's words that a stretch of the
    document has in the same order. It must reach ``least_share``, and ``answer_share`` for
    the item's answer, its last quarter. Items of ``FIRST_WORDS`` words or more are always
    found if copied word for word; reworded or shorter, they need ``LEAST_WORDS``
    words. Null and empty texts on either side match nothing. Rows
    that repeat a document are searched each; rows that repeat an item count once for each.
    An empty table on either side gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, item_id long, cosine double, share double"
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text")
    passages = F.greatest(F.lit(1), F.round(F.size(F.split("text", r"[ \t\n\x0B\f\r]+")) / PASSAGE))
    blocks = math.ceil((items.agg(F.sum(passages)).first()[0] or 0) / PASSAGES_PER_SCAN)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        if len(rows):
            found = found.unionByName(_search(texts, _items(rows), schema, cosine, least_share, answer_share))
    return found


def _search(texts: DataFrame, items: Items, schema: str, cosine: float, least_share: float, answer_share: float) -> DataFrame:
    idf = _idf(texts, items)
    space = latent_space(texts, items, idf)
    wanted = [(i, x) for i, item in enumerate(items.words) for x in ([item, *items.passages[i]] if len(items.passages[i]) > 1 else [item])]
    owner = np.array([i for i, _ in wanted])
    targets = np.zeros((len(wanted), space.shape[1]), np.float32)
    for i, (_, passage) in enumerate(wanted):
        word = np.searchsorted(items.vocabulary, passage)
        if len(word) >= LEAST_WORDS:
            targets[i] = idf[word] @ space[word]
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    place, verbatim = space * idf[:, None], Verbatim(items.words)

    def near(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(first word, item, cosine) of windows close to an item, texts in order."""
        at, word = _hits(hashes, items)
        if not len(at):
            return
        step, _ = _spans(at, first, STEP)
        starts = np.flatnonzero(np.diff(step, prepend=-1))
        ends = np.searchsorted(step, step[starts] + PASSAGE // STEP)
        dense = ends - starts >= LEAST_WORDS
        starts, ends = starts[dense], ends[dense]
        for i in range(0, len(starts), 4_000):
            a, n = starts[i : i + 4_000], (ends - starts)[i : i + 4_000]
            begin = np.cumsum(n) - n
            inside = np.arange(n.sum()) - np.repeat(begin - a, n)
            size = np.sqrt(np.add.reduceat(idf[word[inside]] ** 2, begin))
            # words that a window repeats can take this above 1
            close = _sums(place, word, a, n) @ targets.T / size[:, None]
            w, target = np.nonzero(close >= cosine)
            if len(w):
                pair = np.flatnonzero(np.diff(w * len(items.ids) + owner[target], prepend=-1))
                yield from zip(at[a[w[pair]]].tolist(), owner[target[pair]].tolist(), np.maximum.reduceat(close[w, target], pair).clip(max=1).tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, hashes, first in _blocks(batches):
            best = {copy: (1.0, 1.0) for copy in verbatim.find(hashes, first)}
            checked: dict[tuple[int, int], int] = {}  # where the last stretch ends
            for start, i, close in near(hashes, first):
                text, item = int(np.searchsorted(first, start, "right")) - 1, items.words[i]
                end = min(first[text + 1], start + PASSAGE + len(item))
                if best.get((text, i), (0, 0))[1] == 1 or end <= checked.get((text, i), 0):
                    continue
                if len(item) > 2 * PASSAGE:  # many windows come close to a long item: look further ahead, but less often
                    end = min(first[text + 1], end + len(item) // 2)
                checked[text, i] = end
                stretch = hashes[max(first[text], start - len(item)) : end]
                share = common_words(item, stretch) / len(item)
                answer = item[-max(1, len(item) // 4) :]
                if share >= least_share and common_words(answer, stretch) >= answer_share * len(answer):
                    best[text, i] = max(best.get((text, i), (0, 0)), (close, share), key=lambda x: x[1])
            ids = batch["doc_id"].slice(row, len(first) - 1).to_pylist()
            out = [(ids[text], items.ids[i], *scores) for (text, i), scores in best.items()]
            columns = zip(*out) if out else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "cosine", "share"])

    return texts.mapInArrow(search, schema)
