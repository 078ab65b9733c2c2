"""The reversible line index and its cuckoo filters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import line_dedup
from reelflow.llm.line_dedup import CuckooFilter


@pytest.mark.parametrize("n", [0, 1, 30, 5_000, 87_000])
def test_filter_fills_up_and_forgets(n):
    hashes = np.random.default_rng(n).integers(-(1 << 63), 1 << 63, n + 20_000)
    members, strangers = hashes[:n], hashes[n:]
    held = CuckooFilter.sized(n)
    for _ in range(20):  # in parts, up to the planned load
        part, members = members[: n // 20 + 1], members[n // 20 + 1 :]
        held.insert(part)
    more = strangers[: held.room()]
    held.insert(more)
    members = np.concatenate([hashes[:n], more])
    assert held.room() == 0 or len(more) == len(strangers)
    assert held.contains(members).all()
    assert held.contains(strangers[len(more) :]).mean() < 0.002 if len(more) < len(strangers) else True
    held = CuckooFilter.loads(held.dumps())
    held.delete(members)
    assert not held.table.any()


def test_deleting_documents_undoes_adding_them(spark):
    line = "this line is long enough to count"
    rows = [(i, f"{line}\nonly document number {i} has this") for i in range(6)] + [(9, None), (10, ""), (11, "short\nshort")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = line_dedup.index_lines(docs.where("doc_id <> 5"))
    both = line_dedup.add_references(first, line_dedup.line_references(docs.where("doc_id = 5")))
    again = line_dedup.delete_documents(both, docs.where("doc_id = 5"))
    table = lambda index: sorted(map(tuple, index.counts.select("k1", "k2", "n", "last").collect()))
    assert table(again) == table(first) != table(both)
    known = again.filters.toPandas()["filter"].map(lambda x: np.count_nonzero(CuckooFilter.loads(x).table)).sum()
    assert known == first.counts.count() == 6
    kept = line_dedup.drop_repeated_lines(docs, both).where(F.col("n_dropped") > 0)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_deleting_from_several_filters_keeps_the_other_keys(spark):
    # the first filter, which holds one key, seems to hold the key of the second as well
    first, second = CuckooFilter.sized(10), CuckooFilter.sized(1_000)
    kept, gone = 5 << 48 | 1, 5 << 48 | 1 << 6 | 1
    first.insert(np.array([kept]))
    second.insert(np.array([gone]))
    new = spark.createDataFrame
    index = line_dedup.LineIndex(
        new([(kept, 0, 1), (gone, 0, 2)], "k1 long, k2 long, doc_id long"),
        new([(0, kept, 0, 1, 1), (0, gone, 0, 1, 2)], line_dedup._COUNTS),
        new([(0, 0, first.dumps()), (0, 1, second.dumps())], line_dedup._FILTERS),
    )
    left = line_dedup.delete_documents(index, new([(2,)], "doc_id long"))
    again = line_dedup.add_references(left, new([(kept, 0, 3)], "k1 long, k2 long, doc_id long"))
    assert [tuple(r) for r in again.counts.select("k1", "n", "last").collect()] == [(kept, 2, 3)]
