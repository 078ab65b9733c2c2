"""Find near-duplicate documents by an exact Jaccard join of their word n-grams.

The join is a prefix filter join. All n-grams have one order, rare ones first. Two sets
that are similar enough must share an n-gram in a short prefix of that order, so only
prefixes are joined; sizes, positions and coarse summaries of the rest rule out most
pairs before any whole set is compared.

The result is wanted as groups, not as pairs, and a group may hold a large part of all
documents. So documents with equal sets are merged first. Then each document that shares a
prefix n-gram with others is compared with one leader of that n-gram, which merges large
groups after a few comparisons per document. Only pairs that are still in different groups
are enumerated at the end, which makes the groups exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.tables import shuffle_partitions, small_enough, store
from reelflow.llm.text import mix, shingles, text_blocks, words

#: N-grams are counted in so many cells by hash; frequent ones make their cell stand out.
#: Every task gets the cells' ranks, a byte each. Cells are counted in blocks.
CELLS, BLOCK = 1 << 24, 1 << 16
#: Bins of the histogram by which different sets are told apart; each counts to 15 in 4 bits.
#: Large sets get more bins, so that about ``PER_BIN`` n-grams fall in each, up to a limit
#: beyond which more pairs are left for the exact comparison.
BINS, MOST_BINS, PER_BIN = 256, 1 << 15, 4
#: Bits by which pairs are told apart as soon as they meet.
PARITY_BITS = 512
#: Bins that are compared at once.
BINS_AT_ONCE = 1 << 20
#: Comparisons with leaders before the remaining pairs are enumerated.
LEADER_TURNS = 2
#: The remaining pairs are enumerated early once there are so few for each prefix n-gram.
PAIRS_PER_ROW = 128
#: Comparisons with one partner before all pairs that are left are compared.
PARTNER_TURNS = 3

_SETS = "doc_id long, size int, k1 long, k2 long, prefix array<long>, bins binary, parity array<long>"


class Likeness(NamedTuple):
    """Sets are linked if ``percent`` / 100 of their union is shared."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        return size - -(-size * self.percent // 100) + 1

    def overlap(self, sizes: Column | np.ndarray) -> Column | np.ndarray:
        """What two sets must at least share, times 100 + percent; ``sizes`` is their sum."""
        return sizes * self.percent


def _each_text(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for row, data, offsets in text_blocks(batch["text"]):
            yield from zip(ids[row:], shingles(words(data, offsets), n))


def _rarity(docs: DataFrame, n: int) -> np.ndarray:
    """Of each cell of n-gram hashes how frequent its most frequent n-gram may be, 0 to 15."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint16)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                grams = np.concatenate([np.empty(0, np.uint64), *shingles(words(data, offsets), n)])
                cells, found = np.unique(grams % np.uint64(CELLS), return_counts=True)
                total[cells] = np.minimum(total[cells] + found, 65535)
        yield packed((i, total[i * BLOCK : (i + 1) * BLOCK]) for i in range(CELLS // BLOCK))

    def packed(blocks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        press = zstandard.ZstdCompressor(level=1)
        rows = [(i, press.compress(x.tobytes())) for i, x in blocks if x.any()]
        return pa.RecordBatch.from_pydict({"block": pa.array([i for i, _ in rows], pa.int32()), "counts": pa.array([x for _, x in rows], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for i, x in zip(batch["block"].to_pylist(), batch["counts"]):
                x = np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint16)
                totals[i] = np.minimum(totals.get(i, 0) + x.astype(np.uint32), 65535)
        yield packed((i, x.astype(np.uint16)) for i, x in totals.items())

    schema = "block int, counts binary"
    counted = docs.mapInArrow(count, schema).repartition(min(64, shuffle_partitions(docs)), "block").mapInArrow(add, schema).toArrow()
    total = np.zeros(CELLS, np.float32)
    for i, x in zip(counted["block"].to_pylist(), counted["counts"]):
        total[i * BLOCK : (i + 1) * BLOCK] = np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint16)
    usual = max(1.0, float(total.mean()))
    return np.clip(np.ceil(np.log2(np.maximum(total, 1) / usual) * 2), 0, 15).astype(np.uint8)


def _ordered(grams: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The distinct n-grams as numbers that sort rare ones first."""
    level = rarity[(grams % np.uint64(CELLS)).astype(np.int64)]
    return np.unique(level.astype(np.uint64) << np.uint64(59) | grams >> np.uint64(5))


def _parity(grams: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of the n-grams fell there."""
    odd = np.bincount((mix(grams) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _histogram(grams: np.ndarray) -> bytes:
    """The size of a set, then how many of its n-grams fall in each bin."""
    bins = BINS
    while bins < MOST_BINS and bins * PER_BIN < len(grams):
        bins *= 2
    counts = np.minimum(np.bincount((mix(grams) % np.uint64(bins)).astype(np.int64), minlength=bins), 15).astype(np.uint8)
    return np.uint32(len(grams)).tobytes() + (counts[: bins // 2] << 4 | counts[bins // 2 :]).tobytes()


def _unpacked(column: pa.Array, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and bins of the given rows, whose histograms all have ``length`` bytes."""
    _, at, data = column.buffers()
    starts = np.frombuffer(at, np.int32)[column.offset :][rows]
    found = np.frombuffer(data, np.uint8)[starts[:, None] + np.arange(length)]
    sizes = np.ascontiguousarray(found[:, :4]).view(np.uint32)[:, 0].astype(np.int64)
    return sizes, np.concatenate([found[:, 4:] >> 4, found[:, 4:] & 15], axis=1)


def _may_link(x: pa.Array, y: pa.Array, like: Likeness) -> np.ndarray:
    """Which pairs of histograms leave it possible that the sets are similar enough.

    Two sets share at most the smaller count of each bin, and what the bins did not count.
    Of two histograms the longer is folded to the length of the other.
    """
    lengths = np.stack([pc.binary_length(v).to_numpy(zero_copy_only=False) for v in (x, y)])
    good = np.zeros(len(x), bool)
    for a, b in np.unique(lengths, axis=1).T:
        rows = np.flatnonzero((lengths[0] == a) & (lengths[1] == b))
        for part in np.array_split(rows, -(-len(rows) * max(a, b) // BINS_AT_ONCE)):
            (n, p), (m, q) = _unpacked(x, part, a), _unpacked(y, part, b)
            uncounted = n + m - p.sum(1, dtype=np.int64) - q.sum(1, dtype=np.int64)
            width = min(p.shape[1], q.shape[1])
            p, q = (v if v.shape[1] == width else v.reshape(len(part), -1, width).sum(1, dtype=np.int32) for v in (p, q))
            shared = np.minimum(p, q).sum(1, dtype=np.int64) + uncounted
            good[part] = shared * (100 + like.percent) >= like.overlap(n + m)
    return good


def _do_link(x: pa.Array, y: pa.Array, like: Likeness) -> np.ndarray:
    """Which pairs of whole sets are similar enough."""
    good = np.zeros(len(x), bool)
    for i, pair in enumerate(zip(x, y)):
        a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in pair)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        good[i] = int(np.count_nonzero(both[1:] == both[:-1])) * (100 + like.percent) >= like.overlap(len(a) + len(b))
    return good


def _sets(docs: DataFrame, rarity: np.ndarray, like: Likeness) -> DataFrame:
    """Of each document the size, identity, prefix and histogram of its n-gram set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, grams in _each_text(iter([batch]), like.words):
                grams = _ordered(grams, rarity)
                k1, k2 = (int(mix(grams ^ np.uint64(s)).sum(dtype=np.uint64).astype(np.int64)) for s in (0, 0x5DEECE66D))
                out.append((doc_id, len(grams), k1, k2, grams[: like.prefix(len(grams))].astype(np.int64) if len(grams) else [], _histogram(grams), _parity(grams)))
            columns = zip(*out) if out else [()] * 7
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "size", "k1", "k2", "prefix", "bins", "parity"])

    return docs.mapInArrow(rows, _SETS)


def _shared(sets: DataFrame) -> DataFrame:
    """The rows (gram, place, doc_id, size) of prefix n-grams that more than one document has.

    The rows are sorted in ranges, which may split the documents of one n-gram, so that a
    frequent one is spread over tasks. An n-gram at the edge of a range is kept unseen.
    """
    rows = sets.select("doc_id", "size", F.posexplode("prefix").alias("place", "gram"))
    rows = rows.select("gram", "place", "doc_id", "size").repartitionByRange(shuffle_partitions(sets), "gram", "doc_id")

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None  # the last row so far, and the n-gram in front of it
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            gram = batch["gram"].to_numpy()
            same = gram == np.concatenate([gram[:1] if before is None else [before], gram[:-1]])
            before = gram[-2] if len(gram) > 1 else gram[0] if before is None else before
            same[:-1] |= gram[:-1] == gram[1:]
            yield batch.slice(0, len(gram) - 1).filter(pa.array(same[:-1]))
            held = batch.slice(len(gram) - 1)
        if held is not None:
            yield held

    return rows.sortWithinPartitions("gram", "doc_id").mapInArrow(repeated, "gram long, place int, doc_id long, size int")


def _whole_sets(docs: DataFrame, like: Likeness) -> DataFrame:
    """(doc_id, grams) with all n-grams of each document as sorted 64-bit numbers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(i, np.unique(grams).tobytes()) for i, grams in _each_text(iter([batch]), like.words)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], pa.int64()), pa.array([x for _, x in out], pa.binary())], ["doc_id", "grams"])

    return docs.mapInArrow(rows, "doc_id long, grams binary")


def _fit(pairs: DataFrame, marks: DataFrame, column: str, like: Likeness, test: Callable[[pa.Array, pa.Array, Likeness], np.ndarray]) -> DataFrame:
    """The pairs (a, b) whose two values of ``column`` in ``marks`` (doc_id, ...) pass the test."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(test(batch["x"], batch["y"], like)))

    both = pairs.select("a", "b").join(marks.select(F.col("doc_id").alias("a"), F.col(column).alias("x")), "a")
    both = both.join(marks.select(F.col("doc_id").alias("b"), F.col(column).alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(rows, "a long, b long")


def _linked(pairs: DataFrame, bins: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The pairs whose sets are similar enough: by histogram first, then exactly.

    Whole sets are made only for documents of which the histograms leave a pair. In a
    large group nearly all pairs are left, so each document is first compared with one
    partner; pairs that are then in one group need no comparison.
    """

    likely, links = store(_fit(pairs, bins, "bins", like, _may_link), "ngram-likely"), None
    for turn in range(PARTNER_TURNS + 1):
        one = store(likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "ngram-partners")
        last = turn == PARTNER_TURNS or likely.count() <= 8 * one.count()
        chosen = likely if last else one
        ids = chosen.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = store(_whole_sets(docs.join(small_enough(ids), "doc_id", "left_semi"), like), "ngram-grams")
        found = store(_fit(chosen, sets, "grams", like, _do_link), "ngram-links", 200)
        links = found if links is None else links.unionByName(found)
        if last:
            return links
        group = connected_components(links)
        rest = likely.join(one, ["a", "b"], "left_anti")
        for end in ("a", "b"):
            of = group.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
            rest = rest.join(of, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
        likely = store(rest.where("group_a <> group_b").select("a", "b"), "ngram-likely")


def _pairs(x: DataFrame, y: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (a, b) of documents in different groups that a shared prefix n-gram doesn't rule out.

    If it is their first shared n-gram, no more can be shared than what follows it in
    either set. And sets differ in as many n-grams at least as in bits of their parities.
    """
    y = y.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "place", "component", "parity")])
    rest = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    both = F.col("size") + F.col("other_size")
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_BITS // 64))
    met = x.join(y, "gram").where(F.col("component") != F.col("other_component"))
    met = met.where((rest * (100 + like.percent) >= like.overlap(both)) & (differ * (100 + like.percent) <= both * (100 - like.percent)))
    return met.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def _placed(posts: DataFrame, marks: DataFrame) -> DataFrame:
    """``posts`` (gram, place, doc_id, size) with the columns of ``marks``, one row per document and size.

    The n-grams of a document are put together first, so that it meets its marks once.
    """
    own = posts.groupBy("doc_id", "size").agg(F.collect_list(F.struct("gram", "place")).alias("grams"))
    return own.join(marks, ["doc_id", "size"]).select(*marks.columns, F.inline("grams"))


def near_duplicate_groups(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Size of each document's n-gram set and the smallest id of its group.

    Two documents are linked if their sets of distinct word n-grams are similar enough, and
    a group is all that links connect. A text of fewer words than an n-gram has one n-gram,
    all its words. Null texts and texts without words have none and are linked with nothing.
    Returns doc_id, n_shingles and component_id, one row per row of ``docs``. Rows that
    repeat an id count as one document with several texts; rows without id get no group. An
    empty table gives an empty result. Other columns are ignored.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sets = store(_sets(whole, _rarity(whole, like.words), like), "ngram-sets")
    named = sets.where("doc_id is not null and size > 0")
    same = named.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = named.select("doc_id", "k1", "k2").join(same, ["k1", "k2"]).where("doc_id <> first")
    copies = store(copies.select("doc_id", "first"), "ngram-copies")
    firsts = named.join(small_enough(copies.select("doc_id")), "doc_id", "left_anti")

    shared = store(_shared(firsts), "ngram-shared", 50_000)
    bins = named.select("doc_id", "bins")

    links = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    marks = firsts.select("doc_id", "size", "parity", F.col("doc_id").alias("component"))
    posts, tested, groups = shared.withColumn("component", F.col("doc_id")), None, None
    for turn in range(LEADER_TURNS + 1):
        mixed = posts.groupBy("gram", "component").agg(F.count("*").alias("n")).groupBy("gram")
        mixed = mixed.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).where("n * n > squares")
        mixed = store(mixed.select("gram", (F.col("n") * F.col("n") - F.col("squares")).alias("pairs")), "ngram-mixed")
        posts = posts.join(mixed.select("gram"), "gram", "left_semi").select(*shared.columns)
        posts = store(_placed(posts, marks), "ngram-posts")
        few = (mixed.agg(F.sum("pairs")).first()[0] or 0) <= PAIRS_PER_ROW * shared.count()
        last = few or turn == LEADER_TURNS
        if last:
            others = posts
        else:
            leader = F.min(F.struct(F.xxhash64(F.lit(turn), "component"), F.xxhash64(F.lit(turn), "doc_id"), "doc_id", "size", "place", "component", "parity"))
            others = posts.groupBy("gram").agg(leader.alias("leader")).select("gram", "leader.*")
        pairs = _pairs(posts, others, like)
        pairs = store(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "ngram-pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = links.unionByName(_linked(pairs, bins, whole, like))
        groups = connected_components(links)
        if last:
            break
        marks = firsts.select("doc_id", "size", "parity").join(groups, F.col("doc_id") == F.col("node"), "left")
        # stored, since the next turn reads it more than once
        marks = store(marks.select("doc_id", "size", "parity", F.coalesce("component", "doc_id").alias("component")), "ngram-marks")
        posts = _placed(posts.select(*shared.columns), marks)
    result = sets.select("doc_id", F.col("size").cast("long").alias("n_shingles")).join(groups, F.col("doc_id") == F.col("node"), "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
