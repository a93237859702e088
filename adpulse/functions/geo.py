"""Geographic bounds and geohash cells as pure column arithmetic (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import col_of, decimal_or_zero

# The standard geohash alphabet: base-32 digits without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Longitude and latitude bounds of the country the log covers (inclusive).
DEFAULT_BOUNDS = (73.0, 136.0, 3.0, 53.0)

# Masks that spread the low 32 bits of a long to the even bit positions.
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def log_point(df: DataFrame, lon_col: str = "lat", lat_col: str = "long") -> DataFrame:
    """Add ``point_lon`` and ``point_lat`` doubles parsed from the log's coordinate strings.

    The log labels its coordinates crosswise, so by default longitude is read from
    column ``lat`` and latitude from ``long``.  Unparseable values read as 0.
    """
    return df.withColumn("point_lon", decimal_or_zero(lon_col)).withColumn(
        "point_lat", decimal_or_zero(lat_col))


def in_bounds(lon: str | Column, lat: str | Column, bounds=DEFAULT_BOUNDS) -> Column:
    """Whether (lon, lat) lies inside ``bounds`` (inclusive); NULL counts as outside."""
    lo_x, hi_x, lo_y, hi_y = bounds
    x, y = col_of(lon), col_of(lat)
    return F.coalesce(x.between(lo_x, hi_x) & y.between(lo_y, hi_y), F.lit(False))


def _quantise(c: Column, offset: float, span: float, bits: int) -> Column:
    cells = float(1 << bits)
    q = F.floor((c + F.lit(offset)) / F.lit(span) * F.lit(cells))
    return F.least(F.greatest(q, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def _spread(df: DataFrame, name: str) -> DataFrame:
    for shift, mask in _SPREAD_STEPS:
        c = F.col(name)
        df = df.withColumn(name, c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask)))
    return df


def with_geohash(df: DataFrame, lon: str | Column, lat: str | Column, out: str = "geohash",
                 precision: int = 6, when: Column | None = None) -> DataFrame:
    """Add the standard base-32 geohash of (lon, lat) as column ``out``.

    Each axis is quantised to its share of the ``5 * precision`` bits, the bits are
    interleaved longitude first and every 5 bits map to one alphabet character.
    Boundary points go to the upper cell, as in the usual bisection.  ``when``
    restricts the cell to rows where it holds; other rows get NULL.
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    gx, gy = f"__{out}_x", f"__{out}_y"
    df = df.withColumn(gx, _quantise(col_of(lon), 180.0, 360.0, lon_bits)).withColumn(
        gy, _quantise(col_of(lat), 90.0, 180.0, lat_bits))
    df = _spread(_spread(df, gx), gy)
    if lon_bits == lat_bits:
        interleaved = F.shiftleft(F.col(gx), 1).bitwiseOR(F.col(gy))
    else:
        interleaved = F.col(gx).bitwiseOR(F.shiftleft(F.col(gy), 1))
    df = df.withColumn(gx, interleaved)
    digits = [
        F.substring(F.lit(GEOHASH_ALPHABET),
                    F.shiftright(F.col(gx), total - 5 * (i + 1)).bitwiseAND(F.lit(31)).cast("int") + 1, 1)
        for i in range(precision)
    ]
    cell = F.concat(*digits)
    if when is not None:
        cell = F.when(when, cell)
    return df.withColumn(out, cell).drop(gx, gy)


def with_log_cell(df: DataFrame, lon_col: str = "lat", lat_col: str = "long",
                  bounds=DEFAULT_BOUNDS, precision: int = 6) -> DataFrame:
    """Add ``point_lon``, ``point_lat``, ``in_bounds`` and ``geohash`` (NULL when out of bounds)."""
    df = log_point(df, lon_col, lat_col)
    df = df.withColumn("in_bounds", in_bounds("point_lon", "point_lat", bounds))
    return with_geohash(df, "point_lon", "point_lat", "geohash", precision, when=F.col("in_bounds"))
