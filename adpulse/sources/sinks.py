"""Writers: Parquet and JSON exports, JDBC tables, report text and
day-partitioned tables that are rewritten one day at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str) -> None:
    """Snappy Parquet; fails if the path exists."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """JSON lines, optionally in one folder per partition value; fails if the path exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a relational table with ``df``; connection details come from the caller."""
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties or {})


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_lines(report: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One ``value`` line per group: the key, then each measure printed as a double.

    A two-part key prints as ``(a,b)``; a single key is bare; NULL prints ``null``.
    """
    key_parts = [_text(F.col(k)) for k in keys]
    key = key_parts[0] if len(keys) == 1 else F.concat(
        F.lit("("), F.concat_ws(",", *key_parts), F.lit(")"))
    values = [_text(F.col(m).cast("double")) for m in measures]
    return report.select(F.concat_ws(",", key, *values).alias("value"))


def write_report_text(report: DataFrame, keys: Sequence[str], measures: Sequence[str],
                      path: str) -> None:
    """Write ``report_lines`` as plain text; fails if the path exists."""
    report_lines(report, keys, measures).write.mode("errorifexists").text(path)


def read_day_table(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table back with its declared types (days stay strings)."""
    return spark.read.schema(schema).parquet(path)


# Folder name under which a partitioned table keeps rows whose partition value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_in(day_col: str, days: Sequence[str | None]) -> Column:
    """Whether the day column is one of ``days`` (a ``None`` entry matches NULL)."""
    named = [d for d in days if d is not None]
    cond = F.col(day_col).isin(named) if named else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(day_col).isNull()
    return F.coalesce(cond, F.lit(False))


def observe_days(df: DataFrame, day_col: str) -> tuple[DataFrame, Callable[[], set]]:
    """``df`` and a function that tells, once ``df`` has been written, which days it held."""
    written = Observation()
    observed = df.observe(written, F.collect_set(day_col).alias("days"), F.count_if(F.col(day_col).isNull()).alias("no_day"))

    def days() -> set:
        try:
            seen = written.get
            return set(seen["days"]) | ({None} if seen["no_day"] else set())
        except Py4JJavaError:  # Spark reports nothing where it planned the rows away as empty
            return {r[0] for r in df.select(day_col).distinct().collect()}
    return observed, days


def write_days(df: DataFrame, path: str, days: Sequence[str] | None = None,
               day_col: str = "bdp_day", sort_by: Sequence[str] = (),
               schema: T.StructType | None = None) -> None:
    """Replace days of a day-partitioned Parquet table, leaving all other days' files alone.

    Days present in ``df`` are rewritten through dynamic partition overwrite.
    With ``days`` given, rows outside them are not written, and listed days
    that hold rows in the table but none in ``df`` are cleared, so a day that
    became empty does not keep stale rows.  Without ``days`` exactly the days
    present in ``df`` are replaced.

    Rows are rebalanced on the day so that each task writes few days, while
    adaptive execution splits a large day over several tasks and files.  The
    write itself reports which days it filled, so ``df`` is computed once.
    """
    spark = df.sparkSession
    if days is not None:
        wanted = list(days)
        df, filled_days = observe_days(df.where(day_in(day_col, wanted)), day_col)
    out = df.hint("rebalance", day_col)
    if sort_by:
        out = out.sortWithinPartitions(day_col, *sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy").partitionBy(day_col).parquet(path))
    if days is None:
        return
    schema = schema or df.schema
    filled = filled_days()
    stored = read_day_table(spark, path, schema).where(day_in(day_col, wanted))
    present = {r[0] for r in stored.select(day_col).distinct().collect()}
    data_cols = [f.name for f in schema.fields if f.name != day_col]
    empty = spark.createDataFrame([], T.StructType([schema[c] for c in data_cols]))
    for day in sorted(present - filled, key=lambda d: (d is None, d or "")):
        folder = NULL_PARTITION if day is None else day
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_col}={folder}")
