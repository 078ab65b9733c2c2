"""Rankers: the logistic rough ranker and the boosted-tree fine ranker, with their features.

Both are fitted with MLlib on train rows only.  Before fitting, rows with identical
(features, label) are collapsed into one weighted row.  For logistic regression this
leaves the objective unchanged, since the loss is a weighted sum over rows.  For the
trees the split statistics are the same weighted sums.  At scale the training set
then grows with the number of distinct feature values, not with the number of
views, and every optimizer pass reads the small table.

Feature rules:

* rough ranker: ``duration_ms``, ``reco_active_level``, ``search_active_level`` as
  raw doubles, missing values set to 0, no scaling.  ``playing_time`` and the three
  flags define the label and are never features.
* fine ranker: the two category codes, the two activity levels and the duration.
  Codes number the distinct text forms of a category on train in code-point order;
  values unseen in train get code 0.  A missing activity level enters the trees as
  -1, below every real level.
  The duration enters as it is, missing as -1.

The trees part a number into at most ``gbt_bins`` ranges, however many values it has.  For
fitting, each duration therefore stands as the nearest of that many typical durations.  The
trees then cut halfway between these, so scoring takes durations as they are, and rows that
the trees can't tell apart collapse into one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.config import Params
from reelflow.operators.ordering import bucketize, number_rows
from reelflow.session import materialize

ROUGH_TERMS = ["x_duration", "x_reco", "x_search"]
CATEGORY_COLUMNS = ["onehot_feat1", "onehot_feat2"]
FINE_FEATURES = ["feat1_code", "feat2_code", "search_active_level", "reco_active_level", "duration_ms"]


# ---------------------------------------------------------------------------- rough


def _rough_inputs(duration: Column | None = None) -> list[Column]:
    duration = F.col("duration_ms") if duration is None else duration
    return [
        F.coalesce(duration.cast("double"), F.lit(0.0)),
        F.coalesce(F.col("reco_active_level").cast("double"), F.lit(0.0)),
        F.coalesce(F.col("search_active_level").cast("double"), F.lit(0.0)),
    ]


def rough_feature_columns(duration: Column | None = None) -> list[Column]:
    """The three raw features as doubles, missing values set to 0."""
    return [c.alias(name) for c, name in zip(_rough_inputs(duration), ROUGH_TERMS)]


def rough_features(split_table: DataFrame) -> DataFrame:
    """Per split row: ``pos``, ``split`` and the rough ranker's three features."""
    return split_table.select("pos", "split", *rough_feature_columns())


def class_weights(n_pos: int, n_neg: int) -> tuple[float, float]:
    """Balanced weights ``n / (2 * n_class)`` for the negative and positive class."""
    n = n_pos + n_neg
    return n / (2.0 * n_neg), n / (2.0 * n_pos)


@dataclass
class RoughRanker:
    """Class-balanced, L2-penalised logistic regression on three raw features."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, max_iter: int = 1000, tol: float = 1e-12) -> "RoughRanker":
        """Minimise ``sum_i w_i * logloss_i + ||beta||^2 / 2`` (intercept unpenalised).

        MLlib minimises ``(1/sum w) * sum_i w_i * logloss_i + regParam/2 * ||beta||^2``.
        Balanced weights sum to the row count ``n``, so ``regParam = 1/n`` gives the
        same optimum; ``standardization=False`` keeps the penalty on raw coefficients.
        The solver runs to a tight tolerance, so the result is the optimum rather than
        an iteration cap.
        """
        rows = train.select(*rough_feature_columns(), F.col("is_effective").cast("double").alias("label"))
        compressed = rows.groupBy(*ROUGH_TERMS, "label").agg(F.count(F.lit(1)).alias("cnt"))
        per_class = {r["label"]: r["n"] for r in compressed.groupBy("label").agg(F.sum("cnt").alias("n")).collect()}
        n_pos, n_neg = int(per_class.get(1.0, 0)), int(per_class.get(0.0, 0))
        if n_pos == 0 or n_neg == 0:
            raise ValueError("the rough ranker needs train rows of both classes")
        w_neg, w_pos = class_weights(n_pos, n_neg)
        weighted = compressed.withColumn(
            "w", F.col("cnt") * F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg))
        )
        data = VectorAssembler(inputCols=ROUGH_TERMS, outputCol="features").transform(weighted).persist()
        try:
            model = LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="w",
                regParam=1.0 / (n_pos + n_neg),
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=max_iter,
                tol=tol,
                family="binomial",
            ).fit(data)
        finally:
            data.unpersist()
        coef = model.coefficients.toArray().tolist()
        return cls(float(model.intercept), dict(zip(ROUGH_TERMS, coef)))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + [(t, self.coefficients[t]) for t in ROUGH_TERMS]

    def probability(self, x_duration: Column, x_reco: Column, x_search: Column) -> Column:
        """``sigmoid(b + x . beta)`` as a built-in expression."""
        z = (
            F.lit(self.intercept)
            + F.lit(self.coefficients["x_duration"]) * x_duration
            + F.lit(self.coefficients["x_reco"]) * x_reco
            + F.lit(self.coefficients["x_search"]) * x_search
        )
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def score(self, duration: Column | None = None) -> Column:
        """The probability for rows carrying profile columns and a duration."""
        return self.probability(*_rough_inputs(duration))


# ------------------------------------------------------------------------ categories


def category_text(column: str) -> Column:
    """A category value as text: integers in plain decimal, missing as ``nan``."""
    return F.coalesce(F.col(column).cast("string"), F.lit("nan"))


@dataclass
class CategoryEncoder:
    """Per category column, its train values numbered from 0 in code-point order."""

    vocabulary: DataFrame  # column, value, code

    @classmethod
    def fit(cls, train: DataFrame) -> "CategoryEncoder":
        values = None
        for c in CATEGORY_COLUMNS:
            part = train.select(F.lit(c).alias("column"), category_text(c).alias("value")).distinct()
            values = part if values is None else values.unionByName(part)
        numbered = number_rows(values, [F.col("value").asc()], within=["column"], name="_n")
        vocab = numbered.select("column", "value", (F.col("_n") - 1).cast("int").alias("code"))
        # stored, so that the planner knows how small it is and sends it to every task
        return cls(materialize(vocab, "vocabulary"))

    def codes(self, df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
        """Add ``feat1_code`` and ``feat2_code``; values absent from train get 0."""
        names = names or {"onehot_feat1": "feat1_code", "onehot_feat2": "feat2_code"}
        out = df
        for c, code_name in names.items():
            vocab = self.vocabulary.where(F.col("column") == c).select(
                F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
            )
            out = out.withColumn(f"_t_{c}", category_text(c)).join(
                vocab, F.col(f"_t_{c}") == F.col(f"_v_{c}"), "left"
            )
            out = out.withColumn(code_name, F.coalesce(F.col(f"_c_{c}"), F.lit(0)).cast("int")).drop(
                f"_t_{c}", f"_v_{c}", f"_c_{c}"
            )
        return out


# ------------------------------------------------------------------------------ fine


def duration_input(duration: Column | None = None) -> Column:
    """The duration as the trees see it, missing as -1."""
    duration = F.col("duration_ms") if duration is None else duration
    return F.coalesce(F.nanvl(duration.cast("double"), F.lit(None)), F.lit(-1.0)).alias("f_duration")


def fine_feature_columns(duration: Column | None = None) -> list[Column]:
    """The five fine features as the trees see them: codes, levels (missing as -1) and
    the duration (missing as -1)."""
    return [
        F.col("feat1_code").cast("double").alias("f_feat1"),
        F.col("feat2_code").cast("double").alias("f_feat2"),
        F.coalesce(F.col("search_active_level").cast("double"), F.lit(-1.0)).alias("f_search"),
        F.coalesce(F.col("reco_active_level").cast("double"), F.lit(-1.0)).alias("f_reco"),
        duration_input(duration),
    ]


TREE_INPUTS = ["f_feat1", "f_feat2", "f_search", "f_reco", "f_duration"]
TREE_ROWS_PER_PARTITION = 50_000


def _further_inputs(columns: Sequence[str]) -> list[Column]:
    """Further columns as the trees see them: doubles, missing as -1."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}") for c in columns]


def typical_values(rows: DataFrame, columns: Sequence[str], count: int) -> list[list[float]]:
    """Per column -1 and up to ``count - 1`` of its values, evenly spread over the rows."""
    probes = [i / max(count - 2, 1) for i in range(count - 1)]
    return [sorted({-1.0, *values}) for values in rows.approxQuantile(list(columns), probes, 0.001)]


def nearest_value(rows: DataFrame, column: str, values: Sequence[float]) -> DataFrame:
    """``rows`` with ``column`` set to the nearest of the sorted ``values``; halfway, the lower one."""
    # bins exclude their upper bound, the trees' ranges include it
    bounds = [math.nextafter((low + high) / 2, math.inf) for low, high in zip(values, values[1:])]
    placed = bucketize(rows, column, [-math.inf, *bounds, math.inf], "_near")
    return placed.withColumn(column, F.get(F.lit(list(values)), F.col("_near").cast("int"))).drop("_near")


@dataclass
class FineRanker:
    """Gradient-boosted trees on the five fine features and, if named, further columns."""

    encoder: CategoryEncoder
    model: GBTClassificationModel
    further: tuple[str, ...] = ()

    @classmethod
    def fit(cls, train: DataFrame, encoder: CategoryEncoder, params: Params = Params(), further: tuple[str, ...] = ()) -> "FineRanker":
        coded = encoder.codes(train)
        inputs = [*TREE_INPUTS, *(f"f_{c}" for c in further)]
        rows = coded.select(*fine_feature_columns(), *_further_inputs(further), F.col("is_effective").cast("double").alias("label"))
        numbers = ["f_duration", *inputs[len(TREE_INPUTS):]]
        known = train.select(duration_input(), *_further_inputs(further))
        for c, values in zip(numbers, typical_values(known, numbers, params.gbt_bins)):
            rows = nearest_value(rows, c, values)
        compressed = rows.groupBy(*inputs, "label").agg(F.count(F.lit(1)).cast("double").alias("w")).persist()
        n_rows = compressed.count()
        # every boosting round runs a few jobs over this table: partitions of about
        # TREE_ROWS_PER_PARTITION rows keep per-task overhead low at any size
        spark = compressed.sparkSession
        parts = max(1, min(-(-n_rows // TREE_ROWS_PER_PARTITION), 2 * spark.sparkContext.defaultParallelism))
        assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(compressed)
        data = assembled.repartition(parts).persist()
        compressed.unpersist()
        try:
            model = GBTClassifier(
                featuresCol="features",
                labelCol="label",
                weightCol="w",
                maxIter=params.gbt_rounds,
                stepSize=params.gbt_step,
                maxDepth=params.gbt_depth,
                maxBins=params.gbt_bins,
                seed=params.seed,
                lossType="logistic",
            ).fit(data)
        finally:
            data.unpersist()
        return cls(encoder, model, further)

    def save(self, path: str) -> None:
        """Store the trees and the vocabulary under a new folder ``path``."""
        root = path.rstrip("/")
        self.model.save(f"{root}/trees")
        self.encoder.vocabulary.write.mode("errorifexists").parquet(f"{root}/vocabulary")

    @classmethod
    def load(cls, spark, path: str, further: tuple[str, ...] = ()) -> "FineRanker":
        """A ranker stored by :meth:`save`, given the further columns it was fitted with."""
        root = path.rstrip("/")
        trees = GBTClassificationModel.load(f"{root}/trees")
        vocabulary = spark.read.parquet(f"{root}/vocabulary")
        return cls(CategoryEncoder(vocabulary), trees, further)

    def score(self, df: DataFrame, out: str = "score", duration: Column | None = None, coded: bool = False) -> DataFrame:
        """Add ``out``: the probability of an effective view."""
        base = df if coded else self.encoder.codes(df)
        inputs = [*TREE_INPUTS, *(f"f_{c}" for c in self.further)]
        feats = base.select("*", *fine_feature_columns(duration), *_further_inputs(self.further))
        assembled = VectorAssembler(inputCols=inputs, outputCol="_features").transform(feats)
        model = self.model.copy()
        model.setFeaturesCol("_features").setProbabilityCol("_prob").setRawPredictionCol(
            "_raw"
        ).setPredictionCol("_pred")
        scored = model.transform(assembled)
        return scored.withColumn(out, vector_to_array(F.col("_prob"))[1]).drop(
            "_features", "_prob", "_raw", "_pred", *inputs
        )


def fine_features(split_table: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Per split row: codes and raw numeric features, nulls kept."""
    return encoder.codes(split_table).select(
        "pos",
        "split",
        "feat1_code",
        "feat2_code",
        F.col("search_active_level").cast("double").alias("search_active_level"),
        F.col("reco_active_level").cast("double").alias("reco_active_level"),
        F.col("duration_ms").cast("double").alias("duration_ms"),
    )
