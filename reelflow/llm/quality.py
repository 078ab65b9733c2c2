"""A byte-level convolutional network, in numpy, that scores the quality of whole texts.

A text is padded and cut into chunks of ``2 * UNIT`` bytes that overlap by half. Learned
filters slide over the embedded bytes; their mean responses in a chunk, together with how
much the chunk repeats itself, pass a dense layer, whose outputs are max-pooled over all
chunks of the text and combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT, STRIDE = 128, 4
EMBEDDING, FILTERS, HIDDEN = 6, 16, 12
LAGS = range(3, 25)
#: Bytes that are scored at once.
BLOCK = 1 << 19


class Layout:
    """Texts side by side, each padded with zeros to whole units and at least 8 bytes."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        size = np.array([len(x) for x in texts])
        self.units = (size + 8 + UNIT - 1) // UNIT
        self.first = np.concatenate([[0], np.cumsum(self.units)[:-1]])
        self.data = np.zeros(int(self.units.sum()) * UNIT, np.uint8)
        for text, at in zip(texts, self.first * UNIT):
            self.data[at : at + len(text)] = np.frombuffer(text, np.uint8)
        ends = np.repeat(self.first * UNIT + size, self.units)
        self.filled = np.clip(ends - np.arange(len(ends)) * UNIT, 0, UNIT)
        self.has_next = np.ones(len(ends), bool)
        self.has_next[self.first + self.units - 1] = False

    def chunks(self, x: np.ndarray) -> np.ndarray:
        """Sums over chunks from sums over units: each unit with the next of its text."""
        out = x.copy()
        out[:-1] += x[1:] * self.has_next[:-1].reshape(-1, *[1] * (x.ndim - 1))
        return out

    def units_of(self, d: np.ndarray) -> np.ndarray:
        """Gradients of units from gradients of chunks."""
        out = d.copy()
        out[1:] += d[:-1] * self.has_next[:-1, None]
        return out

    def repetition(self) -> np.ndarray:
        """Of each chunk, the largest share of bytes that equal the one some lag before."""
        filled = self.units_filled()
        best = np.zeros(len(filled), np.float32)
        for lag in LAGS:
            same = np.zeros(len(self.data), bool)
            np.equal(self.data[lag:], self.data[:-lag], out=same[lag:])
            same &= self.data > 0
            best = np.maximum(best, self.chunks(np.count_nonzero(same.reshape(-1, UNIT), axis=1)) / filled)
        return best

    def units_filled(self) -> np.ndarray:
        return np.maximum(self.chunks(self.filled), 16)


class QualityModel:
    """Weights by name, and what they make of texts."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.w = weights

    @classmethod
    def fresh(cls, seed: int = 5) -> QualityModel:
        r = np.random.default_rng(seed)
        shape = {"embed": (256, EMBEDDING), "near": (STRIDE * EMBEDDING, FILTERS), "far": (STRIDE * EMBEDDING, FILTERS), "bias": (FILTERS,), "dense": (FILTERS + 1, HIDDEN), "dense_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        scale = {"embed": 0.5, "near": 0.2, "far": 0.2, "dense": 0.5, "out": 0.4}
        return cls({k: (r.standard_normal(s) * scale.get(k, 0)).astype(np.float32) for k, s in shape.items()})

    def forward(self, x: Layout) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w = self.w
        a = w["embed"][x.data].reshape(-1, STRIDE * EMBEDDING)
        z = a @ w["near"] + w["bias"]
        z[:-1] += a[1:] @ w["far"]
        per = UNIT // STRIDE
        inside = np.arange(per) * STRIDE < x.filled[:, None]
        h = np.maximum(z, 0).reshape(-1, per, FILTERS) * inside[:, :, None]
        filled = (x.units_filled() / STRIDE).astype(np.float32)
        c = np.concatenate([x.chunks(h.sum(1)) / filled[:, None], x.repetition()[:, None]], 1).astype(np.float32)
        d = np.maximum(c @ w["dense"] + w["dense_bias"], 0)
        p = np.maximum.reduceat(d, x.first)
        score = 1 / (1 + np.exp(-np.clip(p @ w["out"] + w["out_bias"], -30, 30)))
        return score, {"a": a, "h": h, "filled": filled, "c": c, "d": d, "p": p}

    def gradients(self, x: Layout, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean weighted log loss."""
        w, (score, s) = self.w, self.forward(x)
        e = ((score - labels) * weight / len(labels)).astype(np.float32)
        top = s["d"] == np.repeat(s["p"], x.units, axis=0)
        top &= s["d"] > 0
        ties = np.repeat(np.maximum(np.add.reduceat(top, x.first, dtype=np.float32), 1), x.units, axis=0)
        dd = np.repeat(e[:, None] * w["out"], x.units, axis=0) * top / ties
        dc = dd @ w["dense"].T
        du = x.units_of(dc[:, :FILTERS] / s["filled"][:, None])
        dz = (np.repeat(du[:, None], UNIT // STRIDE, axis=1) * (s["h"] > 0)).reshape(-1, FILTERS)
        da = dz @ w["near"].T
        da[1:] += dz[:-1] @ w["far"].T
        da = da.reshape(-1, EMBEDDING)
        embed = np.stack([np.bincount(x.data, da[:, i], 256) for i in range(EMBEDDING)], 1)
        return {
            "embed": embed, "near": s["a"].T @ dz, "far": s["a"][1:].T @ dz[:-1], "bias": dz.sum(0),
            "dense": s["c"].T @ dd, "dense_bias": dd.sum(0), "out": s["p"].T @ e, "out_bias": e.sum(keepdims=True),
        }

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on shuffled batches; both labels weigh the same in total."""
        r, (m, v) = np.random.default_rng(11), ({k: np.zeros_like(x) for k, x in self.w.items()} for _ in range(2))
        share = labels.mean()
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        steps = max(epochs, 600 * batch // len(texts))
        turn, total = 0, steps * -(-len(texts) // batch)
        for _ in range(steps):
            order = r.permutation(len(texts))
            for i in range(0, len(texts), batch):
                rows = order[i : i + batch]
                gradients = self.gradients(Layout([texts[j] for j in rows]), labels[rows], weight[rows])
                turn += 1
                pace = rate * (1 - 0.95 * turn / total)
                for k, g in gradients.items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.01 * (g * g - v[k])
                    self.w[k] -= (pace * (m[k] / (1 - 0.9**turn)) / (np.sqrt(v[k] / (1 - 0.99**turn)) + 1e-7)).astype(np.float32)

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability that each text is of good quality."""
        out, start, size = [], 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > BLOCK:
                out.append(self.forward(Layout(texts[start:i]))[0])
                start, size = i, 0
            size += len(text) + UNIT
        return np.concatenate([*out, self.forward(Layout(texts[start:]))[0]]) if len(texts) else np.empty(0)


def held_out() -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_chars: int = 20_000) -> QualityModel | None:
    """A model of ``labels.quality`` (0 or 1), learnt from at most ``max_rows`` documents.

    The sample is a fixed random one of labelled documents of at most ``max_chars``
    characters that aren't held out. None if it lacks one of the two labels.
    """
    rows = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.where(F.length("text").between(1, max_chars)).select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    if sample["quality"].nunique() < 2:
        return None
    model = QualityModel.fresh()
    model.fit([bytes(x) for x in sample["text"]], sample["quality"].to_numpy(np.float32))
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5) of every document.

    Whole texts are scored; null counts as empty, and empty texts get the model's score of
    nothing. Without a model, when labels were missing, every score is 0.5. Every row has
    its own result, also where ids repeat. Scores depend on the text alone.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch["text"]]
            scores = model.score(texts) if model else np.full(len(texts), 0.5)
            columns = [batch["doc_id"], batch["held_out"], pa.array(scores.astype(float))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("text").cast("binary"))
    scored = whole.mapInArrow(rows, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
