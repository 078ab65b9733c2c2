"""The corpus operators over small tables made up for each test."""

import os
import zlib

import numpy as np
import pytest

from reelflow.llm import decontaminate, fingerprints, licences, pseudonyms, token_files


def test_long_benchmark_items_are_found(spark):
    dice = np.random.default_rng(5)
    prose = lambda n: " ".join(f"word{x}" for x in dice.zipf(1.3, n) % 5_000)
    items = [(i, prose(n)) for i, n in enumerate((20, 45, 120, 300, 1_000))]
    docs = [(i, f"{prose(150)} {text} {prose(150)}") for i, text in items] + [(i, prose(400)) for i in range(10, 200)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in found.collect()) == [(i, i, 1.0) for i, _ in items]


def test_special_tokens_in_texts_keep_their_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one <|endoftext|> two", "a<|startoftext|>b <|endoftext|><|endoftext|>", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(docs, str(tmp_path / "ids"), file.read())
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_documents(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


# The numbers are made up for the test; the card number is a well-known example.
@pytest.mark.parametrize(
    ("text", "private"),
    [
        ("4111111111111111 123", ["4111111111111111"]),
        ("4111111111111111 12/27", ["4111111111111111"]),
        ("2 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
        ("99 99 99 99 99 99 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
        ("4111111111111111 123-45-6789", ["4111111111111111", "123-45-6789"]),
        ("from 12/31/1999 to 31/12/2001", ["12/31/1999", "31/12/2001"]),
    ],
)
def test_personal_data_beside_other_numbers(text, private):
    found = pseudonyms.find_personal_data(text)
    assert [text[x.start : x.end] for x in found] == private
    for x, value in zip(found, private):
        other = pseudonyms.pseudonym(x.kind, value, b"key")
        assert other != value and pseudonyms.pseudonym(x.kind, other, b"key", backwards=True) == value


def test_edits_of_short_texts_stay_near():
    dice = np.random.default_rng(2)
    near = []
    for _ in range(300):
        text, other = (bytes(dice.integers(97, 123, 70, np.uint8)) for _ in range(2))
        a, b, c = map(fingerprints.chunk_set, (text, text[:47] + other[:23], other))
        near.append(fingerprints.likeness(a, b))
        assert fingerprints.likeness(a, c) == 0
    assert np.mean(np.array(near) > 0) > 0.95 and np.median(near) > 0.4


def test_whole_licences_in_other_layouts(spark):
    known = {name: text for name, text in licences.KNOWN if len(text) > 500}
    assert {"MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= known.keys()
    titled = "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + known["MIT"]
    wrapped = titled.replace(" COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS").replace(" copyright notice", "\n  copyright notice")
    unsigned = "Copyright Somebody and others\nAll rights reserved.\n" + known["MIT"]
    other_holder = known["BSD-3-Clause"].replace("THE REGENTS", "SOMEBODY").replace("of the University", "of Somebody")
    texts = [("MIT", titled), ("MIT", wrapped), ("MIT", unsigned), ("BSD-3-Clause", other_holder), *known.items()]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = licences.find_licences(docs, licences.licence_digests(spark)).where("whole_text")
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {i: name for i, (name, _) in enumerate(texts)}
