"""Ingest jobs: raw bid-log text to the typed table, its quarantine, and the
app dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.reports import load_apps
from adpulse.plans.sqlparts import app_dictionary
from adpulse.schemas import AD_LOG_FIELDS
from adpulse.sources import ingest
from adpulse.sources.sinks import write_parquet
from adpulse.sources.lookups import app_conflicts
from adpulse.sources.tables import read_lines, read_table, table_path
from adpulse.storage import output_dir

# Folder names of the typed log and of its quarantine inside an ingest output folder.
TYPED_LOG = "ad_log.parquet"
QUARANTINE = "ad_log.rejected"


def load_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bid-log lines table."""
    return read_table(spark, data_dir, "ad_log_text")


def ingest_log(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Type the raw log into ``<out>/ad_log.parquet`` and quarantine the short lines
    beside it in ``<out>/ad_log.rejected``; returns ``out``.

    Both outputs are plain scans of the text with a split and a filter; no
    shuffle is involved, so the job scales with the number of input splits.
    """
    out = out or output_dir(spark, "ingest")
    lines = load_log_text(spark, data_dir)
    write_parquet(ingest.ingest_ad_log(lines), f"{out}/{TYPED_LOG}")
    write_parquet(ingest.rejected_lines(lines), f"{out}/{QUARANTINE}")
    return out


def ingest_ad_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The typed 85-column log, written (with its quarantine beside it) and read back."""
    out = ingest_log(spark, data_dir, out)
    return spark.read.parquet(f"{out}/{TYPED_LOG}")


def _typed_field(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "string":
        return f
    if kind == "int":
        return f"coalesce(CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS INTEGER) END, 0)"
    t = f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    syntax = r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$"
    return (f"coalesce(CASE WHEN regexp_matches({t}, '{syntax}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END, 0.0)")


INGEST_AD_LOG_SQL = "SELECT " + ",\n  ".join(
    f"{_typed_field(i, kind)} AS \"{name}\"" for i, (name, kind) in enumerate(AD_LOG_FIELDS)) + """
FROM (SELECT string_split(line, ',') AS f FROM ad_log_text) WHERE len(f) >= 85"""


def rejected_log_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines with fewer than 85 fields as ``(line, field_count)``: the ingest runs,
    writing the typed log and this quarantine beside it, and the quarantine is
    read back."""
    out = ingest_log(spark, data_dir, out)
    return spark.read.parquet(f"{out}/{QUARANTINE}")


REJECTED_LINES_SQL = """SELECT line, len(string_split(line, ','))::INT AS field_count
FROM ad_log_text WHERE len(string_split(line, ',')) < 85"""


def app_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id; trailing empty fields count and the last line wins."""
    return load_apps(spark, data_dir, keep_trailing=True)


APP_DICTIONARY_SQL = f"SELECT appid, appname FROM {app_dictionary(True)}"


def app_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids that the dictionary gives several names, with every name and the line that wins."""
    return app_conflicts(read_lines(spark, table_path(data_dir, "app_dict_lines")))


APP_CONFLICTS_SQL = """SELECT f[5] AS appid, list_sort(list(DISTINCT f[2])) AS names, count(*)::BIGINT AS listings,
  arg_max(f[2], row_no) AS winning_name, arg_max(line, row_no) AS winning_line
FROM (SELECT line, regexp_split_to_array(line, '\\s') AS f, row_number() OVER () AS row_no FROM app_dict_lines)
WHERE len(f) >= 5 GROUP BY 1 HAVING count(DISTINCT f[2]) > 1"""
