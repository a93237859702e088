"""Delivery-warehouse jobs over a day range: subject-table loads, marts, the
combined backfill, and day-level analysis and validation of raw sessions.

Loads write day-partitioned Parquet tables under a warehouse folder and
replace exactly the days of the range (days that became empty are cleared);
errors propagate to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.dates import check_range, in_range, range_days
from adpulse.operators import warehouse as ops
from adpulse.schemas import ODS_SESSION_SCHEMA
from adpulse.sources.sinks import read_day_table, write_days
from adpulse.sources.tables import read_table
from adpulse.storage import output_dir

DW_CUSTOMER_TABLE = "dw_release_customer"
DW_EXPOSURE_TABLE = "dw_release_exposure"
DM_CHANNEL_USERS_TABLE = "dm_customer_channel_users"
DM_SOURCES_TABLE = "dm_customer_sources"
QUARANTINE_TABLE = "ods_release_session_quarantine"

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
TABLE_SCHEMAS = {
    DW_CUSTOMER_TABLE: T.StructType(
        [T.StructField(c, _S) for c in ops.SESSION_COLUMNS + ["idcard"]]
        + [T.StructField("age", _I), T.StructField("gender", _I)]
        + [T.StructField(c, _S) for c in ["area_code", "longitude", "latitude", "matter_id",
                                          "model_code", "model_version", "aid"]]
        + [T.StructField("ct", _L), T.StructField("bdp_day", _S)]),
    DW_EXPOSURE_TABLE: T.StructType(
        [T.StructField(c, _S) for c in ops.SESSION_COLUMNS]
        + [T.StructField("ct", _L), T.StructField("bdp_day", _S)]),
    DM_CHANNEL_USERS_TABLE: T.StructType(
        [T.StructField(c, _S) for c in ["sources", "channels", "device_type"]]
        + [T.StructField("user_count", _L), T.StructField("total_count", _L),
           T.StructField("bdp_day", _S)]),
}
TABLE_SCHEMAS[DM_SOURCES_TABLE] = TABLE_SCHEMAS[DM_CHANNEL_USERS_TABLE]


def load_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery-session table."""
    return read_table(spark, data_dir, "ods_release_session", ODS_SESSION_SCHEMA)


def table_path(warehouse: str, table: str) -> str:
    """Folder of one warehouse table."""
    return f"{warehouse.rstrip('/')}/{table}"


def read_warehouse_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A warehouse table with its declared types (days stay strings)."""
    schema = TABLE_SCHEMAS[table]
    return read_day_table(spark, table_path(warehouse, table), schema).select(*schema.names)


def write_range(df: DataFrame, warehouse: str, table: str, begin: str, end: str) -> DataFrame:
    """Replace the range's days of ``table`` with ``df`` and return those days read back."""
    path = table_path(warehouse, table)
    write_days(df, path, range_days(begin, end), schema=TABLE_SCHEMAS[table])
    return read_warehouse_table(df.sparkSession, warehouse, table).where(in_range(begin, end))


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or output_dir(spark, "warehouse")


def dw_release_customer_load(spark: SparkSession, data_dir: str, begin: str,
                             end: str, as_of_year: int | None = None,
                             warehouse: str | None = None) -> DataFrame:
    """Target-customer rows of the range, extensions and demographics unpacked,
    written to the customer subject table.  Ages are counted from the load day's
    year unless ``as_of_year`` is given."""
    check_range(begin, end)
    rows = ops.dw_customer(load_ods(spark, data_dir), begin, end, as_of_year)
    return write_range(rows, _warehouse(spark, warehouse), DW_CUSTOMER_TABLE, begin, end)


def dw_release_exposure_load(spark: SparkSession, data_dir: str, begin: str,
                             end: str, warehouse: str | None = None) -> DataFrame:
    """Exposure-stage rows of the range, written to the exposure subject table."""
    check_range(begin, end)
    rows = ops.dw_exposure(load_ods(spark, data_dir), begin, end)
    return write_range(rows, _warehouse(spark, warehouse), DW_EXPOSURE_TABLE, begin, end)


def dm_customer_detail(spark: SparkSession, data_dir: str, begin: str,
                       end: str, as_of_year: int | None = None) -> DataFrame:
    """Mart detail rows with age bands from the range's target-customer rows."""
    check_range(begin, end)
    dw = ops.dw_customer(load_ods(spark, data_dir), begin, end, as_of_year)
    return ops.dm_customer_detail(dw, begin, end)


def dm_customer_channel_users(spark: SparkSession, data_dir: str, begin: str,
                              end: str, warehouse: str | None = None) -> DataFrame:
    """Distinct and total devices per channel group and day, written to the mart."""
    check_range(begin, end)
    targets = ops.stage_slice(load_ods(spark, data_dir), ops.TARGET, begin, end)
    mart = ops.dm_channel_users(targets, begin, end)
    return write_range(mart, _warehouse(spark, warehouse), DM_CHANNEL_USERS_TABLE, begin, end)


def dm_customer_sources_load(spark: SparkSession, data_dir: str, begin: str,
                             end: str, warehouse: str | None = None) -> DataFrame:
    """Status and session counts per channel group and day, written to the mart."""
    check_range(begin, end)
    targets = ops.stage_slice(load_ods(spark, data_dir), ops.TARGET, begin, end)
    mart = ops.dm_channel_sessions(targets, begin, end)
    return write_range(mart, _warehouse(spark, warehouse), DM_SOURCES_TABLE, begin, end)


def warehouse_backfill(spark: SparkSession, data_dir: str, begin: str,
                       end: str, as_of_year: int | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Load both subject tables for the range, then build both marts from the
    written customer table (so the JSON is parsed once), replacing the range's
    days in all four tables.  Returns ``(table, bdp_day, rows)`` of what was written."""
    check_range(begin, end)
    wh = _warehouse(spark, warehouse)
    ods = load_ods(spark, data_dir)
    write_range(ops.dw_customer(ods, begin, end, as_of_year), wh, DW_CUSTOMER_TABLE, begin, end)
    write_range(ops.dw_exposure(ods, begin, end), wh, DW_EXPOSURE_TABLE, begin, end)
    dw = read_warehouse_table(spark, wh, DW_CUSTOMER_TABLE)
    write_range(ops.dm_channel_users(dw, begin, end), wh, DM_CHANNEL_USERS_TABLE, begin, end)
    write_range(ops.dm_channel_sessions(dw, begin, end), wh, DM_SOURCES_TABLE, begin, end)
    parts = [read_warehouse_table(spark, wh, t).where(in_range(begin, end)).groupBy("bdp_day").agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "bdp_day", "rows")
        for t in (DW_CUSTOMER_TABLE, DW_EXPOSURE_TABLE, DM_CHANNEL_USERS_TABLE, DM_SOURCES_TABLE)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def release_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct sessions per load day and delivery stage."""
    return ops.stage_counts(load_ods(spark, data_dir))


def channel_stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions reaching each stage per load day, source and channel."""
    return ops.channel_stage_sessions(load_ods(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str,
                          as_of_year: int | None = None) -> DataFrame:
    """Target customers and their devices per load day, age band and gender."""
    return ops.customer_demographics(load_ods(spark, data_dir), as_of_year)


def exposure_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures and exposed devices per load day and channel group."""
    return ops.exposure_by_channel(load_ods(spark, data_dir))


def ods_validation_report(spark: SparkSession, data_dir: str,
                          quarantine: str | None = None) -> DataFrame:
    """Quality counts per load day; rows failing a quarantine check are written,
    with the checks they fail, to a day-partitioned quarantine table."""
    ods = load_ods(spark, data_dir)
    path = quarantine or table_path(output_dir(spark, "validation"), QUARANTINE_TABLE)
    (ops.failing_rows(ods).hint("rebalance", "bdp_day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("bdp_day").parquet(path))
    return ops.validation_report(ods)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations credited to the sources and channels whose exposures the device saw
    before, by first, last and evenly shared touch."""
    return ops.channel_attribution(load_ods(spark, data_dir))


# Reference SQL (DuckDB) for the warehouse queries.
# The day range that the SQL of the loads and marts states.
SQL_BEGIN, SQL_END = "2026-03-01", "2026-03-31"

def _range(begin: str, end: str) -> str:
    if begin == end:
        return f"bdp_day = '{begin}'"
    return f"bdp_day >= '{begin}' AND bdp_day < '{end}'"


_EXTS = "(CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END)"


def _ext(key: str) -> str:
    path = f"'$.{key}'"
    return (f"CASE json_type({_EXTS}, {path}) WHEN 'VARCHAR' THEN json_extract_string({_EXTS}, {path})"
            f" WHEN 'NULL' THEN NULL ELSE json_extract({_EXTS}, {path})::VARCHAR END")


_AGE = ("(CAST(substr(bdp_day, 1, 4) AS INT) - TRY_CAST(substr(regexp_extract({id}, '[0-9]{{10}}'), 7, 4) AS INT))")
_GENDER = "(TRY_CAST(substr(regexp_extract({id}, '[0-9]{{17}}'), 17, 1) AS INT) % 2)"
_BAND = ("CASE WHEN {a} BETWEEN 1 AND 17 THEN '1' WHEN {a} BETWEEN 18 AND 25 THEN '2' "
         "WHEN {a} BETWEEN 26 AND 35 THEN '3' WHEN {a} BETWEEN 36 AND 45 THEN '4' "
         "WHEN {a} BETWEEN 46 AND 100 THEN '5' ELSE '' END")

def _dw_customer_rows(cond: str) -> str:
    keys = ", ".join(f"{_ext(k)} AS {k}" for k in ["idcard", "area_code", "longitude", "latitude",
                                                    "matter_id", "model_code", "model_version", "aid"])
    return f"""(SELECT release_session, release_status, device_num, device_type, sources, channels,
  idcard, {_AGE.format(id='idcard')}::INT AS age, {_GENDER.format(id='idcard')}::INT AS gender,
  area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
FROM (SELECT *, {keys} FROM ods_release_session WHERE release_status = '01' AND {cond}))"""


_DW_CUSTOMER_ROWS = _dw_customer_rows(_range(SQL_BEGIN, SQL_END))

DW_CUSTOMER_SQL = f"SELECT * FROM {_DW_CUSTOMER_ROWS}"

# Every target-customer row, whatever its day, as a streaming load appends them.
DW_CUSTOMER_ALL_DAYS_SQL = f"SELECT * FROM {_dw_customer_rows('TRUE')}"

DW_EXPOSURE_SQL = f"""SELECT release_session, release_status, device_num, device_type, sources, channels,
  ct, bdp_day FROM ods_release_session WHERE release_status = '03' AND {_range(SQL_BEGIN, SQL_END)}"""

DM_DETAIL_SQL = f"""SELECT release_session, release_status, device_num, device_type, sources, channels,
  idcard, age, {_BAND.format(a='age')} AS age_range, gender, area_code, ct, bdp_day
FROM {_DW_CUSTOMER_ROWS}"""

DM_CHANNEL_USERS_SQL = f"""SELECT sources, channels, device_type,
  count(DISTINCT device_num)::BIGINT AS user_count, count(device_num)::BIGINT AS total_count, bdp_day
FROM ods_release_session WHERE release_status = '01' AND {_range(SQL_BEGIN, SQL_END)} GROUP BY sources, channels,
  device_type, bdp_day"""

DM_SOURCES_SQL = f"""SELECT sources, channels, device_type,
  count(release_status)::BIGINT AS user_count, count(release_session)::BIGINT AS total_count, bdp_day
FROM ods_release_session WHERE release_status = '01' AND {_range(SQL_BEGIN, SQL_END)} GROUP BY sources, channels,
  device_type, bdp_day"""

STAGE_COUNTS_SQL = """SELECT bdp_day, release_status, count(*)::BIGINT AS rows,
  count(DISTINCT release_session)::BIGINT AS sessions FROM ods_release_session GROUP BY 1, 2"""

CHANNEL_STAGE_SQL = "SELECT bdp_day, sources, channels, " + ", ".join(
    f"count(DISTINCT CASE WHEN release_status = '{c}' THEN release_session END)::BIGINT AS {n}"
    for c, n in ops.STAGES) + " FROM ods_release_session GROUP BY 1, 2, 3"

CUSTOMER_DEMOGRAPHICS_SQL = f"""SELECT bdp_day, {_BAND.format(a='age')} AS age_range, gender,
  count(*)::BIGINT AS rows, count(DISTINCT device_num)::BIGINT AS devices
FROM (SELECT bdp_day, device_num, {_AGE.format(id='idcard')}::INT AS age,
        {_GENDER.format(id='idcard')}::INT AS gender
      FROM (SELECT *, {_ext('idcard')} AS idcard FROM ods_release_session
            WHERE release_status = '01'))
GROUP BY 1, 2, 3"""

EXPOSURE_BY_CHANNEL_SQL = """SELECT bdp_day, sources, channels, device_type, count(*)::BIGINT AS exposures,
  count(DISTINCT device_num)::BIGINT AS devices
FROM ods_release_session WHERE release_status = '03' GROUP BY 1, 2, 3, 4"""

VALIDATION_SQL = f"""SELECT bdp_day, count(*)::BIGINT AS rows,
  count_if(release_session IS NULL)::BIGINT AS null_session,
  count_if(device_num IS NULL)::BIGINT AS null_device,
  count_if({_EXTS} IS NULL)::BIGINT AS bad_exts,
  count_if(release_status IS NULL OR release_status NOT IN ('00', '01', '02', '03', '04', '05', '06'))::BIGINT
    AS unknown_status,
  count_if(strftime(make_timestamp(ct * 1000), '%Y-%m-%d') <> bdp_day)::BIGINT AS late_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ods_release_session) d
               WHERE d.bdp_day = o.bdp_day))::BIGINT AS repeated_rows
FROM ods_release_session o GROUP BY bdp_day"""

WAREHOUSE_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", bdp_day, count(*)::BIGINT AS rows FROM ({sql}) GROUP BY bdp_day"
    for table, sql in [(DW_CUSTOMER_TABLE, DW_CUSTOMER_SQL), (DW_EXPOSURE_TABLE, DW_EXPOSURE_SQL),
                       (DM_CHANNEL_USERS_TABLE, DM_CHANNEL_USERS_SQL), (DM_SOURCES_TABLE, DM_SOURCES_SQL)])

CHANNEL_ATTRIBUTION_SQL = """WITH converted AS (
  SELECT device_num, min(ct) AS at FROM ods_release_session
  WHERE release_status = '06' AND device_num IS NOT NULL GROUP BY 1),
touches AS (
  SELECT DISTINCT t.device_num, t.ct, t.sources, t.channels
  FROM ods_release_session t JOIN converted c ON t.device_num = c.device_num AND t.ct <= c.at
  WHERE t.release_status = '03'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_num ORDER BY ct, sources, channels) AS early,
    row_number() OVER (PARTITION BY device_num ORDER BY ct DESC, sources, channels) AS late,
    count(*) OVER (PARTITION BY device_num) AS n FROM touches)
SELECT sources, channels, count_if(early = 1)::BIGINT AS first_touch, count_if(late = 1)::BIGINT AS last_touch,
  sum(1.0::DOUBLE / n) AS shared_credit FROM ranked GROUP BY 1, 2"""
