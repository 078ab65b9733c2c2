"""Readers that bind the declared schemas by column name.

Parquet, ORC and JSON carry types; CSV is read as text, the null tokens ``NA``, ``NaN``
and ``null`` become null, and values are cast by name.  In CSV a quoted empty field
(``""``) is the empty string, while an unquoted empty field carries no value and
reads as null.  Columns beyond the declared
ones pass through unchanged.  A missing required column, or one whose stored type
cannot be cast to the declared type, is an error raised before any job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.session import materialize
from reelflow.sources import schemas

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if isinstance(target, _NUMERIC):
        return isinstance(source, _NUMERIC + (T.BooleanType, T.StringType))
    if isinstance(target, T.StringType):
        return isinstance(source, _NUMERIC + (T.StringType, T.BooleanType, T.DateType, T.TimestampType))
    if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType))
    return source == target


def _text_value(name: str, target: T.DataType) -> Column:
    """A text field as a typed value: null tokens become null, numbers are parsed.

    Whole numbers may carry a zero fraction or an exponent, as exports write them once a
    column has gaps. Text that isn't a value of the type stops the job.
    """
    c = F.col(name)
    if isinstance(target, T.StringType):
        return F.when(c.isin(*schemas.TEXT_NULL_TOKENS), F.lit(None)).otherwise(c)
    text = F.trim(F.when(~c.isin("", *schemas.TEXT_NULL_TOKENS), c))
    problem = F.concat(F.lit(f"column {name} has a value that is not {target.simpleString()}: "), text)
    failure = F.raise_error(problem).cast(target)
    if not isinstance(target, T.IntegralType):
        return F.coalesce(text.try_cast(target), F.when(text != "", failure))
    # a cast that fails is slow, so a zero fraction goes first
    value = F.regexp_replace(text, r"^([+-]?[0-9]+)\.0$", "$1").try_cast(target)
    exact = text.try_cast(T.DecimalType(38, 12))
    whole = F.when(exact == F.floor(exact), exact.try_cast(target))
    return F.coalesce(value, F.when(text != "", F.coalesce(whole, failure)))


def bind_schema(
    df: DataFrame,
    declared: T.StructType,
    required: list[str],
    nan_as_null: list[str] = (),
    text_source: bool = False,
) -> DataFrame:
    """Select the declared columns by name, cast to their types; extras pass through."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing declared column(s): {', '.join(missing)}")
    bad = [
        f"{f.name} ({present[f.name].simpleString()} -> {f.dataType.simpleString()})"
        for f in declared.fields
        if f.name in present and not _castable(present[f.name], f.dataType)
    ]
    if bad:
        raise TypeError(f"column(s) not castable to the declared type: {', '.join(bad)}")

    out = []
    for f in declared.fields:
        if f.name not in present:
            c = F.lit(None).cast(f.dataType)
        elif text_source and isinstance(present[f.name], T.StringType):
            c = _text_value(f.name, f.dataType)
        elif present[f.name] == f.dataType:
            c = F.col(f.name)
        else:
            c = F.col(f.name).cast(f.dataType)
        if f.name in nan_as_null:
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        out.append(c.alias(f.name))
    declared_names = {f.name for f in declared.fields}
    extras = [F.col(f"`{n}`") for n in df.columns if n not in declared_names]
    return df.select(*out, *extras)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.lower()
    for ext in ("csv", "json", "orc"):
        if lowered.endswith("." + ext):
            return ext
    return "parquet"


def _load(spark: SparkSession, path: str, fmt: str, declared: T.StructType) -> DataFrame:
    """The stored table; CSV with every field as text, exactly as written.

    Quoted text may hold quotes (doubled), commas and line breaks, so a record can span
    lines and a file is read by one task. If all columns are declared numbers, records
    can't span lines, and large files are split over tasks.
    """
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    # an empty quoted field stays an empty string
    reader = spark.read.options(header=True, inferSchema=False, escape='"', nullValue="\u0000", emptyValue="")
    lines = reader.csv(path)
    numbers = {f.name for f in declared.fields if isinstance(f.dataType, _NUMERIC)}
    return lines if set(lines.columns) <= numbers else reader.option("multiLine", True).csv(path)


def read_interactions(
    spark: SparkSession, path: str, fmt: str | None = None, keep_nan: bool = False
) -> DataFrame:
    """The viewing log with its declared schema; NaN durations and play times read as null.

    Parquet sources carry ``row_id``.  A text source without it gets ``row_id`` from
    file order (file path, then position in the file), numbered from 0.  With
    ``keep_nan`` NaN stays NaN, for data-quality counts.
    """
    fmt = _format_of(path, fmt)
    raw = _load(spark, path, fmt, schemas.INTERACTIONS)
    unnumbered = "row_id" not in raw.columns
    log = bind_schema(
        _with_place(raw) if unnumbered else raw,
        schemas.INTERACTIONS,
        schemas.REQUIRED["interactions"],
        [] if keep_nan else schemas.NAN_AS_NULL["interactions"],
        text_source=fmt == "csv",
    )
    return _in_file_order(log) if unnumbered else log


def _with_place(raw: DataFrame) -> DataFrame:
    """Rows with the piece of a file they come from and a number that grows within it."""
    return raw.select(
        "*",
        F.lit(None).cast("long").alias("row_id"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )


def _in_file_order(log: DataFrame) -> DataFrame:
    """``log`` with ``row_id`` from its rows' places, stored once with its values parsed.

    Rows are read in file order already, so none is moved or sorted: a small table, with one
    row per piece of a file, holds how many rows come before the piece.
    """
    stored = materialize(log.drop("row_id"), "log")
    pieces = stored.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_line").alias("_first"))
    earlier = Window.partitionBy().orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    pieces = materialize(pieces.select("_file", "_block", before.alias("_shift")), "pieces")
    numbered = stored.join(F.broadcast(pieces), ["_file", "_block"])
    columns = [F.col(f"`{c}`") for c in log.columns if c not in ("row_id", "_file", "_block", "_line")]
    return numbered.select((F.col("_line") + F.col("_shift")).alias("row_id"), *columns)


def read_user_features(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The profile export; repeated users and exact copies are kept, text kept verbatim."""
    fmt = _format_of(path, fmt)
    return bind_schema(
        _load(spark, path, fmt, schemas.USER_FEATURES),
        schemas.USER_FEATURES,
        schemas.REQUIRED["user_features"],
        text_source=fmt == "csv",
    )


def read_rec_requests(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Recommendation requests: who asks, when, and for how many videos."""
    fmt = _format_of(path, fmt)
    return bind_schema(
        _load(spark, path, fmt, schemas.REC_REQUESTS),
        schemas.REC_REQUESTS,
        schemas.REQUIRED["rec_requests"],
        text_source=fmt == "csv",
    )


def table_path(data_dir: str, name: str) -> str:
    """Location of one table in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
