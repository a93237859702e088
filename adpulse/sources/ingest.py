"""Raw bid-log text to the typed 85-column table.

Each line is split at every comma, keeping empty pieces; there is no quoting,
header or trimming.  Lines with fewer than 85 pieces are rejected (and can be
quarantined), extra pieces are ignored, and pieces bind to columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import to_double_or_zero, to_int_or_zero
from adpulse.schemas import AD_LOG_FIELDS, AD_LOG_SCHEMA

FIELD_COUNT = len(AD_LOG_FIELDS)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the comma-split ``__fields`` and their ``field_count`` (empty pieces kept)."""
    return lines.withColumn("__fields", F.split(F.col(line_col), ",", -1)).withColumn(
        "field_count", F.size("__fields").cast("int"))


def coerce_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Type a table of strings: bad ints become 0 and bad doubles 0.0; strings stay as is."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            c = to_int_or_zero(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = to_double_or_zero(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ingest_ad_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed bid log from raw lines; lines short of 85 fields are dropped."""
    split = with_fields(lines, line_col).where(F.col("field_count") >= FIELD_COUNT)
    raw = split.select(*[F.col("__fields")[i].alias(name)
                         for i, (name, _) in enumerate(AD_LOG_FIELDS)])
    return coerce_columns(raw, AD_LOG_SCHEMA)


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines ingest drops, as ``(line, field_count)``; an empty line has one field."""
    split = with_fields(lines, line_col)
    return split.where(F.col("field_count") < FIELD_COUNT).select(
        F.col(line_col).alias("line"), "field_count")
