"""Delivery tables kept in the catalog, for people who report in SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.dates import check_range, range_days
from adpulse.functions.demographics import register_functions
from adpulse.operators import warehouse as ops
from adpulse.plans import warehouse
from adpulse.sources.catalog import create_day_table, replace_table_days
from adpulse.storage import output_dir


def new_database(spark: SparkSession) -> str:
    """A database of its own for one run, in the output folder."""
    name = f"delivery_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{output_dir(spark, 'catalog')}'")
    return name


def load_delivery_tables(ods: DataFrame, database: str, begin: str, end: str, as_of_year: int | None = None) -> None:
    """Load a day range of both subject tables into ``database``, creating what is missing there.

    A rerun replaces the days of its range and nothing else."""
    check_range(begin, end)
    spark, days = ods.sparkSession, range_days(begin, end)
    for table, rows in ((warehouse.DW_CUSTOMER_TABLE, ops.dw_customer(ods, begin, end, as_of_year)),
                        (warehouse.DW_EXPOSURE_TABLE, ops.dw_exposure(ods, begin, end))):
        create_day_table(spark, f"{database}.{table}", warehouse.TABLE_SCHEMAS[table])
        replace_table_days(rows, f"{database}.{table}", days)
    register_functions(spark, database)


# Target customers per source and age band, and how many of them were shown an ad.
AGE_REPORT = """
WITH customers AS (
  SELECT DISTINCT sources, {database}.getAgeRange(age) AS age_range, release_session
  FROM {database}.dw_release_customer),
shown AS (SELECT DISTINCT release_session AS shown_session FROM {database}.dw_release_exposure)
SELECT sources, age_range, count(release_session) AS customers, count(shown_session) AS exposed
FROM customers LEFT JOIN shown ON release_session = shown_session
GROUP BY sources, age_range"""


def catalog_age_report(spark: SparkSession, data_dir: str, begin: str, end: str, as_of_year: int | None = None,
                       database: str | None = None) -> DataFrame:
    """Load a day range into the catalog tables of ``database`` (a new one by default), then
    report from these tables in SQL."""
    database = database or new_database(spark)
    load_delivery_tables(warehouse.load_ods(spark, data_dir), database, begin, end, as_of_year)
    return spark.sql(AGE_REPORT.format(database=database))


CATALOG_AGE_SQL = f"""WITH c AS ({warehouse.DM_DETAIL_SQL}), e AS ({warehouse.DW_EXPOSURE_SQL})
SELECT sources, age_range, count(DISTINCT release_session)::BIGINT AS customers,
  count(DISTINCT CASE WHEN release_session IN (SELECT release_session FROM e WHERE release_session IS NOT NULL)
                 THEN release_session END)::BIGINT AS exposed
FROM c GROUP BY 1, 2"""
