"""Age and gender from identity-card numbers, and age bands."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import col_of

# Inclusive age bands and their codes; anything else (NULL too) is ''.
AGE_BANDS = [(1, 17, "1"), (18, 25, "2"), (26, 35, "3"), (36, 45, "4"), (46, 100, "5")]


def age(idcard: str | Column, as_of_year: int | Column | None = None) -> Column:
    """Year minus the birth year: digits 7-10 of the first run of 10 digits; NULL without one.

    ``as_of_year`` is a year or a year column; by default the current year.
    """
    if as_of_year is None:
        as_of_year = datetime.date.today().year
    year = as_of_year if isinstance(as_of_year, Column) else F.lit(as_of_year)
    run = F.regexp_extract(col_of(idcard), "[0-9]{10}", 0)
    return (year - F.substring(run, 7, 4).try_cast("int")).cast("int")


def gender(idcard: str | Column) -> Column:
    """Parity of the 17th digit of the first run of 17 digits; NULL without one."""
    run = F.regexp_extract(col_of(idcard), "[0-9]{17}", 0)
    return (F.substring(run, 17, 1).try_cast("int") % 2).cast("int")


def age_band(age_col: str | Column) -> Column:
    """Age band code: '1' to '5' for the inclusive bands, '' otherwise (NULL included)."""
    a = col_of(age_col)
    out = None
    for lo, hi, code in AGE_BANDS:
        cond = a.between(lo, hi)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(""))


def register_functions(spark: SparkSession, database: str | None = None) -> None:
    """Make the age band callable from SQL as ``getAgeRange(age)``: for this session, or, with
    a ``database``, for everyone who uses the catalog."""
    cases = " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '{code}'" for lo, hi, code in AGE_BANDS)
    kind, name = ("", f"{database}.getAgeRange") if database else ("TEMPORARY ", "getAgeRange")
    spark.sql(f"CREATE OR REPLACE {kind}FUNCTION {name}(age INT) RETURNS STRING RETURN CASE {cases} ELSE '' END")
