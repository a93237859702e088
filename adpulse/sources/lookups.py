"""App dictionary and stop-word list, parsed from text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of a dictionary line are separated by single white-space characters.
_SEPARATOR = r"\s"
APP_ID_FIELD, APP_NAME_FIELD, APP_CATEGORY_FIELD, MIN_FIELDS = 4, 1, 3, 5


def app_dictionary(lines: DataFrame, keep_trailing: bool = True, field: int = APP_NAME_FIELD,
                   out: str = "appname") -> DataFrame:
    """``(appid, appname)`` with one row per app id; the last line in stored order wins.
    Another ``field`` of the lines can be taken instead of the name, as column ``out``.

    ``lines`` has ``line`` and an orderable ``pos``.  Every single white-space
    character separates two fields, so runs give empty fields.  Reports keep
    trailing empty fields (``keep_trailing=True``); taggers drop them.  Lines
    with fewer than five fields are skipped; header lines are ordinary lines.
    """
    text = F.col("line")
    if not keep_trailing:
        text = F.regexp_replace(text, _SEPARATOR + "+$", "")
    fields = F.split(text, _SEPARATOR, -1)
    parsed = lines.select(fields.alias("f"), "pos").where(F.size("f") >= MIN_FIELDS)
    return parsed.groupBy(F.col("f")[APP_ID_FIELD].alias("appid")).agg(
        F.max_by(F.col("f")[field], F.col("pos")).alias(out))


def app_conflicts(lines: DataFrame) -> DataFrame:
    """App ids that the dictionary lists under several names: the names, the number of
    lines, and the last line in stored order, whose name wins."""
    fields = F.split("line", _SEPARATOR, -1)
    parsed = lines.select("line", "pos", fields.alias("f")).where(F.size("f") >= MIN_FIELDS).select(
        F.col("f")[APP_ID_FIELD].alias("appid"), F.col("f")[APP_NAME_FIELD].alias("name"), "line", "pos")
    return parsed.groupBy("appid").agg(
        F.sort_array(F.collect_set("name")).alias("names"), F.count(F.lit(1)).alias("listings"),
        F.max_by("name", "pos").alias("winning_name"), F.max_by("line", "pos").alias("winning_line")).where(
        F.size("names") > 1)


def stopwords(lines: DataFrame) -> DataFrame:
    """``(word)``: each whole line, untrimmed and case-sensitive, de-duplicated."""
    return lines.select(F.col("line").alias("word")).distinct()
