"""CSV texts and numbers survive writing and reading, record by record. All rows are made up."""

import pandas as pd
import pytest

from reelflow import sources
from reelflow.plans import jobs
from reelflow.sources.exports import write_csv

TEXTS = ['a "b" c', '"', '""', "a,b", "two\nlines", "dos\r\nlines", '",\n"', " outer ", "é ü", "back\\slash", '\\"', "", None, "#x", "'", "tab\t", "NAN", "\n", "it's, \"so\"\n\n"]
LOG = ["user_id", "item_id", "timestamp", "playing_time", "duration_ms", "like", "follow", "forward"]


def profiles():
    n = len(TEXTS)
    return pd.DataFrame(
        {
            "device_tier": TEXTS[::-1], "user_id": [2**62 + i for i in range(n)], "onehot_feat1": pd.array([None, *range(1, n)], "Int64"),
            "onehot_feat2": TEXTS, "search_active_level": 1, "reco_active_level": 2, "register_days": 3, "note, \"new\"": TEXTS,
        }
    )


def texts_of(frame, columns):
    return [tuple(None if x is None or x != x else x for x in row) for row in frame[columns].itertuples(index=False)]


@pytest.mark.parametrize("writer", ["pandas", "spark"])
def test_texts_come_back_exactly(spark, tmp_path, writer):
    table, path = profiles(), str(tmp_path / "users.csv")
    if writer == "spark":
        rows = [tuple(None if x is pd.NA else x for x in row) for row in table.astype(object).itertuples(index=False)]
        types = ["string", "long", "int", "string", "int", "int", "int", "string"]
        frame = spark.createDataFrame(rows, ", ".join(f"`{c}` {t}" for c, t in zip(table.columns, types)))
        write_csv(frame.repartition(3), path)
    else:  # pandas writes null and the empty string alike, unless all texts are quoted
        table = table[table["onehot_feat2"].ne("") & table["device_tier"].ne("")]
        table.to_csv(path, index=False)
    got = sources.read_user_features(spark, path, "csv").toPandas().sort_values("user_id")
    columns = ["user_id", "onehot_feat2", "device_tier", "note, \"new\""]
    assert texts_of(got, columns) == texts_of(table, columns)


def test_records_over_several_lines_are_numbered_in_file_order(spark, tmp_path):
    rows = [(i, 100 + i, 7, i, 5.5, 1000.0, i % 2, 0, None if i == 3 else 0, f"line\nbreak, \"{i}\"") for i in range(200)]
    frame = spark.createDataFrame(rows, "row_id long, user_id long, item_id long, timestamp long, playing_time double, duration_ms double, like int, follow int, forward int, note string")
    write_csv(frame.repartition(4), str(tmp_path / "log"), order="row_id", partitions=5)
    first = next(iter(sorted((tmp_path / "log").glob("part-*")))).read_text().split("\n")
    assert first[0].startswith("user_id,") and first[1].startswith("100,7,0,5.5,1000.0,0,0,0.0,")
    got = sources.read_interactions(spark, str(tmp_path / "log"), "csv").orderBy("row_id")
    assert [tuple(r) for r in got.select(frame.columns).collect()] == rows


def test_numbers_of_a_log_are_parsed_only_once(spark, tmp_path):
    for part in range(3):
        rows = [(part, 10 * part + i, i, 5.5, 1000.0, 0, 0, 0) for i in range(10)]
        pd.DataFrame(rows, columns=LOG).to_csv(tmp_path / f"part-{part}.csv", index=False)
    log = sources.read_interactions(spark, str(tmp_path), "csv")
    assert [r["row_id"] for r in log.orderBy("item_id").collect()] == list(range(30))
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert "raise_error" not in plan and "try_cast" not in plan


def test_prepared_exports_number_views_before_any_is_dropped(spark, tmp_path):
    log = pd.DataFrame([(1, 5, 10, 900, 1000, 0, 0, 0), (1, 6, 11, 0, 0, 0, 0, 0), (1, 7, None, "NA", 1000.5, 1, 0, 0)], columns=LOG)
    log.to_csv(tmp_path / "log.csv", index=False)
    table = profiles().head(1).assign(user_id=1)
    table.to_csv(tmp_path / "users.csv", index=False)
    got = jobs.prepare_exports(spark, str(tmp_path / "log.csv"), str(tmp_path / "users.csv"), str(tmp_path / "out"))
    assert [tuple(r) for r in got.orderBy("row_id").select("row_id", "item_id", "timestamp", "onehot_feat2", "is_effective").collect()] == [
        (1, 5, 10, 'a "b" c', 1), (3, 7, None, 'a "b" c', 1),
    ]
    log.assign(like="yes").to_csv(tmp_path / "bad.csv", index=False)
    with pytest.raises(Exception, match="column like"):
        jobs.prepare_exports(spark, str(tmp_path / "bad.csv"), str(tmp_path / "users.csv"), str(tmp_path / "bad"))
