"""Geohash cells of the bid log against the business-area cache."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import FUNNEL_COLUMNS
from adpulse.functions.geo import DEFAULT_BOUNDS, in_bounds, with_geohash, with_log_cell
from adpulse.functions.text import decimal_or_zero
from adpulse.operators.lookup import lookup_side
from adpulse.functions.json import parse_response
from adpulse.operators.reports import REGION_KEYS, funnel_by
from adpulse.operators.tags import attach_business_areas
from adpulse.storage import cut_lineage


def filter_geo_bounds(log: DataFrame, lon_col: str = "lat", lat_col: str = "long",
                      bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Rows whose point (unparseable coordinates read as 0) lies inside ``bounds``."""
    return log.where(in_bounds(decimal_or_zero(lon_col), decimal_or_zero(lat_col), bounds))


def in_bounds_cells(log: DataFrame, lon_col: str = "lat", lat_col: str = "long",
                    bounds=DEFAULT_BOUNDS) -> DataFrame:
    """``(geohash, point_lon, point_lat)`` for every in-bounds log row."""
    cells = with_log_cell(log.select(lon_col, lat_col), lon_col, lat_col, bounds)
    return cells.where("in_bounds").select("geohash", "point_lon", "point_lat")


def unresolved_cells(log: DataFrame, cache: DataFrame, **kw) -> DataFrame:
    """In-bounds cells missing from the cache with their smallest point: the batch to geocode.

    Points are reduced to one per cell before the anti-join, so only distinct
    cells cross the shuffle.
    """
    cells = in_bounds_cells(log, **kw).groupBy("geohash").agg(
        F.min(F.struct(F.col("point_lon").alias("lon"), F.col("point_lat").alias("lat"))).alias("p"))
    missing = cells.join(lookup_side(cache.select("geohash")), "geohash", "left_anti")
    return missing.select("geohash", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))


def coverage_by_city(log: DataFrame, cache: DataFrame, lon_col: str = "lat",
                     lat_col: str = "long", bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Per province and city: in-bounds rows, rows whose cell is cached, and their ratio."""
    cells = with_log_cell(log.select(*REGION_KEYS, lon_col, lat_col), lon_col, lat_col, bounds)
    known = lookup_side(cache.select("geohash", F.lit(True).alias("__known")))
    joined = cells.join(known, "geohash", "left")
    agg = joined.groupBy(*REGION_KEYS).agg(
        F.count_if(F.col("in_bounds")).alias("in_bounds_rows"),
        F.count_if(F.col("in_bounds") & F.col("__known").isNotNull()).alias("covered_rows"))
    return agg.withColumn("coverage", F.try_divide(F.col("covered_rows"),
                                                   F.col("in_bounds_rows")).cast("double"))


def business_area_funnel(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Nested funnel per business area; a row counts once for each distinct area of its cell."""
    tagged = attach_business_areas(log.select("lat", "long", *FUNNEL_COLUMNS), cache)
    exploded = tagged.select(F.explode(F.array_distinct("areas")).alias("businessarea"),
                             *FUNNEL_COLUMNS)
    return funnel_by(exploded, ["businessarea"])


def response_cells(responses: DataFrame, precision: int = 6) -> DataFrame:
    """``(geohash, lon, lat, areas)`` for answers that name at least one business area."""
    parsed = responses.select("lon", "lat", parse_response("body")["areas"].alias("areas"))
    named = parsed.where(F.size("areas") > 0)
    return with_geohash(named, "lon", "lat", "geohash", precision)


def new_cache_cells(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Cells resolved by ``responses`` that the cache lacks, one row each.

    Per cell the answer with the smallest (lon, lat, areas) defines it, so the
    result does not depend on arrival order.
    """
    cand = response_cells(responses).join(cache.select("geohash"), "geohash", "left_anti")
    best = cand.groupBy("geohash").agg(F.min(F.struct("lon", "lat", "areas")).alias("b"))
    return best.select("geohash", F.col("b.areas").alias("areas"))


def refresh_area_cache(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The whole cache after adding new cells; known cells are never replaced."""
    return cache.select("geohash", "areas").unionByName(new_cache_cells(cache, responses))


EARTH_RADIUS_M = 6371008.8

# Widths in degrees of the squares in which neighbours are searched; each divides 360.  With the
# last one, a square and its neighbours are the whole earth.
SEARCH_SQUARES = [0.01, 0.05, 0.25, 1.25, 6.0, 30.0, 120.0]
PARTS = 5  # into which each side of a square is cut to leave out points that cannot be nearest


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Metres between two points along the surface of a sphere."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * F.lit(2 * EARTH_RADIUS_M)


def _in_squares(points: DataFrame, width: float, reach: int) -> DataFrame:
    """``points`` once for every square up to ``reach`` squares away from their own."""
    columns = round(360 / width)
    steps = F.array(*[F.lit(d) for d in range(-reach, reach + 1)])
    return (points.withColumn("__dx", F.explode(steps)).withColumn("__dy", F.explode(steps))
            .withColumn("__x", F.pmod(F.floor((F.col("lon") + 180) / width) + F.col("__dx"), F.lit(columns)))
            .withColumn("__y", F.floor((F.col("lat") + 90) / width) + F.col("__dy")).drop("__dx", "__dy"))


def pairs_in_reach(cells: DataFrame, known: DataFrame, width: float) -> DataFrame:
    """Each cell with the ``known`` points (lon, lat, areas) of its own and the neighbouring squares
    that may be its nearest: ``m`` metres away, at ``__lon`` and ``__lat``.

    A cell first meets one point from each part of these squares, and then all points of those parts
    that may hold a closer one, so that cells near a crowded square do not meet the whole crowd."""
    side, part = width / PARTS, ["__x", "__y", "__part_x", "__part_y"]
    points = (_in_squares(known, width, 0).withColumn("__part_x", F.floor((F.col("lon") + 180) / side))
              .withColumn("__part_y", F.floor((F.col("lat") + 90) / side))
              .withColumnsRenamed({"lon": "__lon", "lat": "__lat"}))
    one_each = points.groupBy(*part).agg(F.min(F.struct("__lon", "__lat")).alias("p")).select(*part, "p.*")
    metres = distance_m(F.col("lon"), F.col("lat"), F.col("__lon"), F.col("__lat"))
    within = _in_squares(cells, width, 1).join(lookup_side(one_each), ["__x", "__y"]).groupBy("geohash").agg(
        (F.min(metres) * (1 + 1e-9)).alias("within"))
    across = 2 * math.radians(side) * EARTH_RADIUS_M
    likely = _in_squares(cells.join(lookup_side(within), "geohash"), width, 1).join(
        lookup_side(one_each), ["__x", "__y"]).where(metres - across <= F.col("within")).drop("__lon", "__lat")
    return likely.join(lookup_side(points), part).where(metres <= F.col("within")).select(
        "geohash", metres.alias("m"), "__lon", "__lat", "areas")


def nearest_areas(cells: DataFrame, responses: DataFrame) -> DataFrame:
    """``cells`` (geohash, lon, lat) with the ``areas`` of the nearest answered point and its
    ``distance_m``; both NULL where no answer names any area.

    A cell meets only points of its own and the neighbouring squares.  Its nearest one is
    certain if no point outside them can be closer; the cells left over look again in wider squares."""
    known = cut_lineage(response_cells(responses).groupBy("lon", "lat").agg(F.min("areas").alias("areas")))
    left, found = cut_lineage(cells.select("geohash", "lon", "lat")), None
    for width in SEARCH_SQUARES:
        last = width == SEARCH_SQUARES[-1]
        best = pairs_in_reach(left, known, width).groupBy("geohash").agg(
            F.min(F.struct("m", "__lon", "__lat", "areas")).alias("best"))
        certain = F.asin(F.cos(F.radians("lat")) * F.lit(math.sin(math.radians(min(width, 90.0))))) * EARTH_RADIUS_M
        looked = cut_lineage(left.join(lookup_side(best), "geohash", "left").withColumn(
            "sure", F.lit(True) if last else F.coalesce(F.col("best.m") <= certain, F.lit(False))))
        done = looked.where("sure").select("geohash", "lon", "lat", F.col("best.m").alias("distance_m"), "best.areas")
        found = done if found is None else found.unionByName(done)
        left = looked.where("NOT sure").select("geohash", "lon", "lat")
        if left.isEmpty():
            break
    return found
