"""The corpus operators over a folder of tables, with production settings.

Each function takes a session and a folder that holds ``documents.parquet`` and, where
needed, ``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import decontaminate, fingerprints, licences, line_dedup, mixing, ngram_join, pivot_search, pseudonyms, quality, secret_scan, token_files, vectors
from reelflow.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, sources weighing 5, 2, 1."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_copies=2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of each document without repeated lines."""
    docs = _table(spark, data_dir, "documents")
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.index_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, rated against an edit of each and the next document."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return ngram_join.near_duplicate_groups(_table(spark, data_dir, "documents"), ngram_join.Likeness(words=4, percent=85))


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents consist of or state."""
    return licences.find_licences(_table(spark, data_dir, "documents"), licences.licence_digests(spark))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a network trained on the labels that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs, _table(spark, data_dir, "labels")))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Positions and checksums of all documents in token files written for them.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer, end_id=1)
    return token_files.read_documents(spark, path)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal data replaced by pseudonyms.

    ``key`` defaults to the environment variable PSEUDONYM_KEY; without it, pseudonyms
    follow a published key and only show what the job does.
    """
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), key or os.environ.get("PSEUDONYM_KEY", "published key").encode())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector, in steps of 1/1024."""
    rows = vectors.whole_numbers(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024)
    found = pivot_search.exact_top_k(rows, rows.where("id % 100 = 0"), k=10)
    return found.withColumnRenamed("id", "vec_id")
