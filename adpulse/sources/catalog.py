"""Catalog tables: scans through SQL expressions and positional, day-partitioned inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.sources.sinks import day_in, observe_days

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def read_catalog_table(spark: SparkSession, name: str, exprs: Sequence[str]) -> DataFrame:
    """Scan a catalog table through a list of SQL expressions (pruned and pushed down)."""
    return spark.table(name).selectExpr(*exprs)


def insert_partitions(df: DataFrame, table: str, overwrite: bool = True) -> None:
    """Insert ``df`` into an existing partitioned catalog table, by the table's column order.

    With ``overwrite`` only the partitions present in ``df`` are replaced:
    ``insertInto`` ignores the writer option, so the session setting is
    switched to dynamic overwrite for the insert and restored afterwards.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    ordered = df.select(*columns)
    previous = spark.conf.get(_OVERWRITE_MODE, None)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=overwrite)
    finally:
        if previous is None:
            spark.conf.unset(_OVERWRITE_MODE)
        else:
            spark.conf.set(_OVERWRITE_MODE, previous)


def create_day_table(spark: SparkSession, name: str, schema: T.StructType, day_col: str = "bdp_day") -> None:
    """A Parquet table partitioned by day, unless the catalog has it already."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema if f.name != day_col)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {day_col} STRING) USING parquet PARTITIONED BY ({day_col})")


def replace_table_days(df: DataFrame, table: str, days: Sequence[str], day_col: str = "bdp_day") -> None:
    """Replace ``days`` of a catalog table with the rows of ``df`` on them; all other days stay,
    and a listed day without new rows is emptied."""
    spark = df.sparkSession
    before = {r[0] for r in spark.table(table).where(day_in(day_col, days)).select(day_col).distinct().collect()}
    rows, filled_days = observe_days(df.where(day_in(day_col, days)), day_col)
    insert_partitions(rows.hint("rebalance", day_col), table)
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != day_col)
    for day in sorted(before - filled_days()):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({day_col} = '{day}') SELECT {columns} WHERE false")


def sql_report(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered under the given view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """At most ``n`` rows; ordered by ``order_by`` first for a repeatable sample."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
