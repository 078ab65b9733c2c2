"""Token ids in a compact file format: bit-plane shuffled, zstandard-compressed blocks.

A token file is a folder of Parquet files in which each row is one chunk: whole
documents, about ``CHUNK_IDS`` ids together. The ids of a chunk are cut into blocks of
``BLOCK_IDS``; each block is transposed into planes and each plane compressed by itself,
since the high planes of token ids hardly vary. The columns ``shard``, ``chunk``,
``n_ids``, ``doc_ids`` and ``lengths`` are the chunk index: Parquet stores them apart from
the planes, so readers find a position without touching the ids.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import arrow_rows, shuffle_partitions

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
#: Words whose ids a worker remembers.
CACHED_WORDS = 2_000_000
#: Frequent words are looked for in about so many documents, and at most so many of them are
#: encoded once for all workers.
SAMPLED_DOCUMENTS, SHARED_WORDS = 20_000, 250_000

_CHUNKS = "shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of a block of unsigned 32-bit ids, lowest plane first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        rows = np.concatenate([np.packbits(rows[i] >> b & 1)[None] for i in range(4) for b in range(8)])
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(row).tobytes()) for row in rows]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block; the number of planes tells bit planes from byte planes."""
    plain = [np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8) for x in planes]
    if len(plain) == 32:
        flat = [np.unpackbits(x, count=n) for x in plain]
        plain = [sum(flat[8 * i + b] << b for b in range(8)).astype(np.uint8) for i in range(4)]
    return np.ascontiguousarray(np.stack(plain, 1)).view("<u4").ravel()


class WordEncoder:
    """Token ids of whole texts, found word by word and remembered.

    It serves tokenizers that drop white space, such as those with word ends: their ids of
    a text are the ids of its words in a row. Other tokenizers get whole texts.
    """

    _of: dict[str, WordEncoder] = {}

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        spaced = any(len(f"-{x.content}-".split()) > 1 for x in self.tokenizer.get_added_tokens_decoder().values())
        self.by_word = not spaced and encode("one \n two") == encode("one") + encode("two") == encode("one two")

    @classmethod
    def shared(cls, tokenizer: str) -> WordEncoder:
        """One encoder per Python worker, so that later tasks find what earlier ones learnt."""
        if tokenizer not in cls._of:
            cls._of = {tokenizer: cls(tokenizer)}
        return cls._of[tokenizer]

    def learn(self, words: pa.Table) -> None:
        """Take over the ids of words that are encoded already."""
        if words and words["word"][0].as_py() not in self.known:
            self.known.update(zip(words["word"].to_pylist(), words["ids"].to_pylist()))

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_word:
            return self._ids(texts)
        split = [text.split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        for i in range(0, len(new), 10_000):
            self.known.update(zip(new[i : i + 10_000], self._ids(new[i : i + 10_000])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def frequent_words(docs: DataFrame, tokenizer: str) -> pa.Table | None:
    """(word, ids) of words that occur often in a sample of the texts, for :meth:`WordEncoder.learn`.

    They only save work: ids are the same with any sample. None if the tokenizer takes no words.
    """
    if not WordEncoder(tokenizer).by_word:
        return None
    share = max(1, docs.count() // SAMPLED_DOCUMENTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                total.update(set(text.split()))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(encoder._ids(batch["word"].to_pylist()), pa.binary())], ["word", "ids"])

    counts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # long words would take up the memory of many others
    chosen = counts.where("n > 1 and length(word) <= 64").orderBy(F.desc("n"), "word").limit(SHARED_WORDS).select("word")
    return chosen.repartition(16).mapInArrow(encode, "word binary, ids binary").toArrow()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, bits: bool = False) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of doc_id (null first).

    ``tokenizer`` is the text of a tokenizers file. Each document ends with ``end_id``, so
    null and empty texts have that id alone. Rows that repeat an id stand in order of their
    texts' hashes. An empty table makes a token file without chunks.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    ranges = whole.repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
    end = np.array([end_id], "<u4").tobytes()
    frequent = frequent_words(whole, tokenizer)

    def chunk(shard: int, number: int, doc_ids: list, found: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(found), "<u4")
        planes = [x for i in range(0, len(ids), BLOCK_IDS) for x in to_planes(ids[i : i + BLOCK_IDS], bits)]
        row = {"shard": shard, "chunk": number, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in found], "planes": planes}
        kinds = {"shard": pa.int32(), "chunk": pa.int32(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "planes": pa.list_(pa.binary())}
        return pa.RecordBatch.from_arrays([pa.array([row[k]], t) for k, t in kinds.items()], list(kinds))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = WordEncoder.shared(tokenizer), TaskContext.get().partitionId()
        encoder.learn(frequent)
        number, size, doc_ids, found = 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                found.append(ids + end)
                size += len(found[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk(shard, number, doc_ids, found)
                    number, size, doc_ids, found = number + 1, 0, [], []
        if found:
            yield chunk(shard, number, doc_ids, found)

    with arrow_rows(docs.sparkSession, 500):
        ranges.mapInArrow(chunks, _CHUNKS).write.option("compression", "none").parquet(path)


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """shard, chunk, n_ids and ``first``: the number of ids before each chunk."""
    index = spark.read.parquet(path).select("shard", "chunk", "n_ids")
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = index.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("earlier"))
    inside = index.withColumn("inside", before(Window.partitionBy("shard").orderBy("chunk")))
    return inside.join(shards, "shard").select("shard", "chunk", "n_ids", (F.col("earlier") + F.col("inside")).alias("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the ids in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_chunk(row)
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                columns = [pa.array(x, pa.int64()) for x in (row["doc_ids"], starts, row["lengths"], sums)]
                same = [pa.array([row[k]] * len(sums), pa.int32()) for k in ("shard", "chunk")]
                yield pa.RecordBatch.from_arrays([*same, *columns], ["shard", "chunk", "doc_id", "inside", "n_tokens", "ids_crc32"])

    with arrow_rows(spark, 4):
        found = spark.read.parquet(path).mapInArrow(documents, "shard int, chunk int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    placed = found.join(read_chunk_index(spark, path), ["shard", "chunk"])
    return placed.select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def decode_chunk(row: dict) -> np.ndarray:
    """All ids of one chunk, a row of the token file."""
    n, planes = row["n_ids"], row["planes"]
    each = len(planes) // -(-n // BLOCK_IDS)
    blocks = [from_planes(planes[i * each : (i + 1) * each], min(BLOCK_IDS, n - i * BLOCK_IDS)) for i in range(len(planes) // each)]
    return np.concatenate(blocks)
