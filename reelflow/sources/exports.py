"""CSV exports that keep every value, in the form data frames are commonly saved in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, order: str | None = None, partitions: int | None = None) -> None:
    """Write ``df`` as a folder of CSV files with header lines.

    Null and NaN are empty fields; the empty string is quoted. Text is quoted where it holds
    quotes, commas or line breaks. If an integer column has a null, all its values carry a
    zero fraction (``6504.0``), since data frames hold such columns as floating numbers.
   XX
    written only if another name is given for it in ``df``.
    """
    whole = [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType) and f.name != order]
    gaps = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in whole]).first().asDict() if whole else {}

    def written(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if gaps.get(field.name):
            value = F.concat(value.cast("string"), F.lit(".0"))
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = F.nanvl(value, F.lit(None)).cast("string")
        return value.alias(field.name)

    if order:
        keys = [order] if partitions is None else [partitions, order]
        df = df.repartitionByRange(*keys).sortWithinPartitions(order)
    rows = df.select(*[written(f) for f in df.schema.fields if f.name != order])
    rows.write.mode("errorifexists").options(
        header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
