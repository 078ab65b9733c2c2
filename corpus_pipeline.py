"""From raw documents to token files: quality, near duplicates, benchmark leaks, mix, tokens.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read
back as the next stage's documents. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import decontaminate, mixing, ngram_join, quality, token_files
from reelflow.llm.tables import small_enough, store
from reelflow.session import scratch_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids``; rows without id stay."""
    return docs.join(small_enough(ids.distinct()), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    model = quality.train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = store(quality.score_quality(docs, model), "quality-scores")
    return _without(docs, scores.where("predicted = 0").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id, the one whose text has the smallest hash stays.
    """
    groups = store(ngram_join.near_duplicate_groups(docs), "duplicate-groups")
    kept = _without(docs, groups.where("component_id <> doc_id").select("doc_id"))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    repeated = store(repeated.select("doc_id"), "repeated-ids")
    one = kept.join(small_enough(repeated), "doc_id", "left_semi").select("doc_id", F.struct(F.xxhash64("text"), *docs.columns).alias("row"))
    one = one.groupBy("doc_id").agg(F.min("row").alias("row")).select(*[F.col(f"row.{c}") for c in docs.columns])
    return _without(kept, repeated).unionByName(one)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, store(leaks.select("doc_id"), "leaks"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights; copies share an id."""
    taken = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"))
    taken = store(taken.agg(F.max("copies").cast("int").alias("_copies")), "mix-copies")
    chosen = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return where each document stands in them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, tokenizer)
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"stage-{name.split()[0]}")
    return docs
