"""The corpus queries over whole tables, held against plain Python."""

import os
import re
import zlib
from hashlib import sha256

import pandas as pd
import pytest

from reelflow.llm import queries

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    return {i: t if isinstance(t, str) else "" for i, t in zip(docs["doc_id"], docs["text"])}


def test_mix_comes_near_every_target(spark, folder):
    got = queries.mixed_sources(spark, folder).toPandas()
    docs = pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id")
    sizes = docs["text"].map(lambda t: len(WORD.findall(t)) if isinstance(t, str) else 0)
    assert got.set_index("doc_id")["size"].to_dict() == sizes.to_dict()
    source = docs["source"].fillna("~none")
    total = sizes.groupby(source).sum()
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(total.index, key=lambda s: s.encode()))}
    target, open_sources, left = {}, set(total.index), 1.5 * total.sum()
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * total[s]}
        if not full:
            break
        target |= {s: 2.0 * total[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    target |= {s: level * weights[s] for s in open_sources}
    got["source"] = got["source"].fillna("~none")
    assert (got["taken"] <= 2 * got["size"]).all()
    for name, rows in got.groupby("source"):
        assert rows["target"].iloc[0] == pytest.approx(target[name])
        assert rows["source_size"].iloc[0] == total[name]
        assert abs(rows["taken"].sum() - target[name]) <= rows["size"].max()
    again = queries.mixed_sources(spark, folder).toPandas().set_index("doc_id")["taken"]
    assert again.to_dict() == got.set_index("doc_id")["taken"].to_dict()


def test_lines_of_three_documents_stay_in_the_last(spark, folder, texts):
    holders = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(lower(line.strip(SPACE)), set()).add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    assert gone
    got = queries.deduplicated_lines(spark, folder).toPandas()
    assert len(got) == len(texts)
    for i, n, dropped, digest in got.itertuples(index=False):
        lines = texts[i].split("\n")
        kept = [x for x in lines if gone.get(lower(x.strip(SPACE)), i) == i]
        assert (n, dropped, digest) == (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())


def test_fingerprints_tell_edits_from_other_documents(spark, folder, texts):
    got = queries.document_fingerprints(spark, folder).toPandas().set_index("doc_id")
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, n = texts[i], len(texts[i])
        edited = text[: n - n // 3] + texts[after][: n // 3]
        assert got.at[i, "n_chars"] == n
        assert got.at[i, "edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert (got.at[i, "fingerprint"] == got.at[after, "fingerprint"]) == (text == texts[after])
    long = got[got["n_chars"] > 1000]
    assert long["near_edited"].median() > 0.55 and long["near_next"].median() < 0.1
    assert got[["near_edited", "near_next"]].stack().between(0, 1).all()


def test_near_duplicate_groups_are_exact(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and min(len(x), len(y)) * 100 >= 85 * max(len(x), len(y)) and 100 * len(x & y) >= 85 * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = queries.near_duplicates(spark, folder).toPandas()
    assert {i: (n, g) for i, n, g in got.itertuples(index=False)} == {i: (len(sets[i]), group[i]) for i in sets}


def test_token_files_hold_every_id(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = queries.token_id_files(spark, folder).toPandas().set_index("doc_id")
    start = 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1]
        assert tuple(got.loc[i]) == (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)


def test_secrets_match_plain_expressions(spark, folder, texts):
    kinds = {
        "assign": (r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    got = queries.secret_spans(spark, folder).toPandas().set_index("doc_id")
    assert got["n_assign"].sum() > 0
    for i, text in texts.items():
        spans = [(m.start(), n, k, m.end()) for n, (k, (p, good)) in enumerate(kinds.items()) for m in re.finditer(p, text) if good(m)]
        joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
        assert got.at[i, "base_sha256"] == sha256(joined.encode()).hexdigest()
        assert tuple(got.loc[i, ["n_assign", "n_access", "n_hex"]]) == tuple(sum(s[2] == k for s in spans) for k in kinds)


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = queries.quality_scores(spark, folder).toPandas().set_index("doc_id")
    assert all(h == (zlib.crc32(str(i).encode()) % 3 == 1) for i, h in got["held_out"].items())
    labels = pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id").join(got[got["held_out"]], how="inner")
    assert (labels["predicted"] == labels["quality"]).mean() > 0.97
    assert (labels[labels["quality"] == 1]["predicted"] == 1).mean() > 0.98


def test_every_exact_leak_is_found(spark, folder, texts):
    items = pd.read_parquet(f"{folder}/benchmark.parquet").dropna()
    plain = lambda text: f" {' '.join(lower(text).split())} "
    exact = {(i, item) for item, text in zip(items["item_id"], items["text"]) if text.strip() for i, t in texts.items() if plain(text) in plain(t)}
    got = queries.benchmark_leaks(spark, folder).toPandas()
    found = set(zip(got["doc_id"], got["item_id"]))
    assert exact and exact <= found and len(found) <= 1.2 * len(exact)


def test_personal_data_is_gone_and_the_rest_is_not(spark, folder, texts):
    got = queries.pseudonymised_documents(spark, folder).toPandas().set_index("doc_id")
    private = re.compile(r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|(?<![\d.])\d+\.\d+\.\d+\.\d+(?![\d.])|(?<!\w)\d{16}(?!\w)")
    weights = lambda digits: [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    card = lambda digits: sum(d - 9 * (d > 9) for d in weights(digits)) % 10 == 0
    found = 0
    for i, text in texts.items():
        now = got.at[i, "text"] or ""
        values = [x for x in private.findall(text) if not x.isdigit() or card(x)]
        found += len(values)
        assert not any(x in now for x in values)
        assert len(private.findall(now)) == len(private.findall(text))
        if not got.at[i, "n_replaced"]:
            assert now == text
    assert found


def test_licence_lines(spark, folder, texts):
    lines = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3."}
    wanted = {(i, k): n for i, t in texts.items() for k, line in lines.items() if (n := t.split("\n").count(line))}
    got = queries.stated_licences(spark, folder).toPandas()
    assert {(i, k): n for i, k, _, n in got.itertuples(index=False)} == wanted
