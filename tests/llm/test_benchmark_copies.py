"""Benchmark items in documents, word for word and reworded. All texts are made up."""

import numpy as np

from reelflow.llm import decontaminate


def test_verbatim_items_in_plain_words_are_all_found(spark):
    """Every word is frequent and stands in many items."""
    dice = np.random.default_rng(1)
    prose = lambda n: " ".join(f"word{x}" for x in dice.integers(0, 120, n))
    items = [(i, prose(int(dice.integers(5, 60)))) for i in range(60)]
    docs = [(i, f"{prose(80)} {text.upper()}\n{prose(80)}") for i, text in items] + [(i, prose(200)) for i in range(100, 1500)]
    docs += [(2000, items[0][1]), (2001, " ".join(items[1][1].split()[:-1])), (2002, None)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    copies = {(r["doc_id"], r["item_id"]) for r in found.where("share = 1").collect()}
    assert copies >= {(i, i) for i, _ in items} | {(2000, 0)}
    assert not [x for x in copies if x[0] >= 100 and x != (2000, 0)]


def test_most_reworded_items_are_found(spark):
    """A fifth of the words are replaced and one in ten is left out."""
    dice = np.random.default_rng(2)
    prose = lambda n: [f"word{x}" for x in dice.zipf(1.2, n) % 20_000]
    items = [(i, prose(int(dice.integers(20, 60)))) for i in range(80)]

    def reworded(words):
        kept = [w for w in words if dice.random() > 0.1]
        return [w if dice.random() > 0.2 else f"other{dice.integers(5000)}" for w in kept]

    docs = [(i, prose(150) + reworded(words) + prose(150)) for i, words in items] + [(i, prose(300)) for i in range(100, 900)]
    tables = [spark.createDataFrame([(i, " ".join(x)) for i, x in rows], columns) for rows, columns in ((docs, "doc_id long, text string"), (items, "item_id long, text string"))]
    found = {tuple(r) for r in decontaminate.find_leaks(*tables).select("doc_id", "item_id").collect()}
    right = {(i, i) for i, _ in items}
    assert len(found & right) >= 0.9 * len(items) and len(found - right) <= 4


def test_reworded_items_in_plain_words_are_found(spark):
    """Every word is frequent and stands in many items; a sixth of each copy's words are replaced."""
    dice = np.random.default_rng(3)
    prose = lambda n: [f"word{x}" for x in dice.integers(0, 60, n)]
    items = [(i, prose(24)) for i in range(40)]

    def reworded(words):
        swapped = set(dice.choice(18, 4, replace=False).tolist())
        return [f"other{dice.integers(9999)}" if at in swapped else w for at, w in enumerate(words)]

    docs = [(i, prose(40) + reworded(words) + prose(40)) for i, words in items] + [(i, prose(200)) for i in range(100, 700)]
    tables = [spark.createDataFrame([(i, " ".join(x)) for i, x in rows], columns) for rows, columns in ((docs, "doc_id long, text string"), (items, "item_id long, text string"))]
    found = {tuple(r) for r in decontaminate.find_leaks(*tables).select("doc_id", "item_id").collect()}
    assert found == {(i, i) for i, _ in items}


def test_cosine_is_at_most_one_with_repeated_words(spark):
    words = " ".join(f"word{x % 7}" for x in range(40))
    docs = spark.createDataFrame([(1, f"other {words} other"), (2, words.replace("word3", "word4", 1))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, words)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {1, 2} and all(r["cosine"] <= 1 for r in found)
