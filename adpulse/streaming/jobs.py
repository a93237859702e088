"""Streaming jobs.  Each takes the folder its input files arrive in and a job
folder holding the checkpoint, state and output tables; calling it again with
the same folders resumes after the last committed batch.

Called as is, a job processes every file that has arrived and returns the
result; with ``every="1 minute"`` (any processing-time interval) it starts the
query on that trigger instead and returns the running ``StreamingQuery``.

Aggregates keep their running totals in Spark's state store (no watermark, so
a row arriving days late still updates its day) and emit changed groups per
batch into a change log.  Table loads append through the exactly-once file
sink.  The cache, identity and profile jobs merge each batch into versioned
tables inside ``foreachBatch``; every batch writes only its own partition, so
a retried batch overwrites its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.funnel import FUNNEL_COLUMNS
from adpulse.functions.ids import ID_COLUMNS, primary_user_id
from adpulse.operators import geo as geo_ops
from adpulse.operators import graph
from adpulse.operators import poi
from adpulse.operators import profiles as profile_ops
from adpulse.operators import warehouse as wh_ops
from adpulse.operators.reports import REGION_KEYS, funnel_by, with_event_day
from adpulse.operators.lookup import lookup_side
from adpulse.operators.tags import exploded_tags
from adpulse.plans.profiles import TAG_INPUT_COLUMNS, profile_day
from adpulse.schemas import AD_LOG_SCHEMA, AREA_CACHE_SCHEMA, GEO_RESPONSE_SCHEMA, ODS_SESSION_SCHEMA
from adpulse.sources.sinks import read_day_table
from adpulse.storage import cut_lineage
from adpulse.streaming.common import (BATCH_COL, change_log_writer, exists, latest, log_rows,
                                      newest_values, read_log, read_stream, run_stream,
                                      snapshot_path, write_batch)

CHECKPOINT = "checkpoint"
CHANGES = "changes"


# Micro-batches between snapshots of a change log.
COMPACT_EVERY = 50


def _aggregate_stream(spark: SparkSession, stream: DataFrame, keys: list[str], job_dir: str,
                      every: str | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run a streaming aggregate into the change log and return the current totals."""
    path = f"{job_dir}/{CHANGES}"
    writer = stream.writeStream.outputMode("update").foreachBatch(
        change_log_writer(path, stream.schema, keys, compact_every))
    return run_stream(writer, f"{job_dir}/{CHECKPOINT}", every,
                      lambda: latest(spark, path, stream.schema, keys))


def stream_region_funnel(spark: SparkSession, input_dir: str, job_dir: str,
                         files_per_batch: int | None = None, every: str | None = None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Running nested funnel totals per province and city."""
    rows = read_stream(spark, input_dir, AD_LOG_SCHEMA, files_per_batch)
    return _aggregate_stream(spark, funnel_by(rows, REGION_KEYS), REGION_KEYS, job_dir, every,
                             compact_every)


def stream_daily_app_funnel(spark: SparkSession, input_dir: str, job_dir: str,
                            files_per_batch: int | None = None, every: str | None = None,
                            compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Nested funnel totals per event day and app; late rows update their day."""
    rows = read_stream(spark, input_dir, AD_LOG_SCHEMA, files_per_batch)
    daily = funnel_by(with_event_day(rows.select("requestdate", "appid", *FUNNEL_COLUMNS)),
                      ["day", "appid"])
    return _aggregate_stream(spark, daily, ["day", "appid"], job_dir, every, compact_every)


def stream_poi_type_counts(spark: SparkSession, input_dir: str, job_dir: str,
                           files_per_batch: int | None = None, every: str | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Running counts of point-of-interest type tags."""
    responses = read_stream(spark, input_dir, GEO_RESPONSE_SCHEMA, files_per_batch)
    counts = poi.poi_type_counts(responses, ordered=False)
    return _aggregate_stream(spark, counts, ["tag"], job_dir, every, compact_every)


DW_CUSTOMER_TABLE = "dw_release_customer"


def stream_dw_customer_load(spark: SparkSession, input_dir: str, job_dir: str,
                            files_per_batch: int | None = None, every: str | None = None,
                            as_of_year: int | None = None) -> DataFrame:
    """Append target-customer rows, unpacked, to a ``bdp_day``-partitioned table."""
    ods = read_stream(spark, input_dir, ODS_SESSION_SCHEMA, files_per_batch)
    rows = wh_ops.with_demographics(wh_ops.with_extensions(
        wh_ops.stage_slice(ods, wh_ops.TARGET)), as_of_year).select(*wh_ops.DW_CUSTOMER_COLUMNS)
    table = f"{job_dir}/{DW_CUSTOMER_TABLE}"
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("bdp_day").option(
        "path", table)
    schema = T.StructType([rows.schema[c] for c in wh_ops.DW_CUSTOMER_COLUMNS])
    return run_stream(writer, f"{job_dir}/{CHECKPOINT}", every, lambda: read_day_table(
        spark, table, schema).select(*wh_ops.DW_CUSTOMER_COLUMNS))


CACHE_COLUMNS = ["geohash", "areas"]


def read_stream_cache(spark: SparkSession, cache_dir: str, before: int | None = None) -> DataFrame:
    """A cache whose ``batch_id`` partitions hold the cells first learned in that batch
    (the initial cells under a negative id)."""
    log = read_log(spark, cache_dir, AREA_CACHE_SCHEMA)
    if before is not None:
        log = log.where(F.col(BATCH_COL) < F.lit(before))
    return log.select(*CACHE_COLUMNS)


def stream_area_cache_refresh(spark: SparkSession, input_dir: str, cache_dir: str, job_dir: str,
                              files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Grow the cache with cells resolved by arriving answers; known cells never change.

    Batch ``n`` compares its answers with the cells of batches before ``n``
    only, so a retried batch recomputes the same new cells.
    """
    responses = read_stream(spark, input_dir, GEO_RESPONSE_SCHEMA, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = read_stream_cache(spark, cache_dir, before=batch_id)
        new = cut_lineage(geo_ops.new_cache_cells(known, batch))
        write_batch(new, cache_dir, batch_id)

    return run_stream(responses.writeStream.foreachBatch(merge), f"{job_dir}/{CHECKPOINT}", every,
                      lambda: read_stream_cache(spark, cache_dir))


LABELS = "labels"
_LABEL_SCHEMA = T.StructType([T.StructField("id", T.StringType()),
                              T.StructField("component", T.StringType())])


def merge_components(label_rows: DataFrame, edges: DataFrame,
                     max_rounds: int = graph.DEFAULT_MAX_ROUNDS) -> DataFrame:
    """The ``(id, component)`` labels that change when ``edges`` join a labelled graph.

    ``label_rows`` holds ``(id, component, batch_id)`` versions; an id's label
    is its newest version.  Each edge end is replaced by its current component
    (or itself when new), components are computed on that small graph of
    touched components, and the ids of every merged component, plus the new
    ids, get their new label.  Each lookup is restricted first to the batch's
    ids or to the merged components, so the
    label history is scanned but never shuffled whole.
    """
    ends = edges.select("src", "dst")
    touched = ends.select(F.col("src").alias("id")).unionByName(
        ends.select(F.col("dst").alias("id"))).distinct()
    lab = newest_values(label_rows.join(lookup_side(touched), "id"), ["id"]).select(
        F.col("id").alias("__x"), F.col("component").alias("__c"))
    lab = cut_lineage(lab)
    mapped = ends.join(lab, ends["src"] == lab["__x"], "left").select(
        F.coalesce("__c", "src").alias("src"), "dst")
    mapped = mapped.join(lab, mapped["dst"] == lab["__x"], "left").select(
        "src", F.coalesce("__c", "dst").alias("dst"))
    vertices = mapped.select(F.col("src").alias("id")).unionByName(mapped.select(F.col("dst").alias("id")))
    roots = cut_lineage(graph.connected_components(vertices, mapped, max_rounds).select(
        F.col("id").alias("__old"), F.col("component").alias("__new")))
    moved = lookup_side(roots.where(F.col("__old") != F.col("__new")))
    # Ids that ever carried a merged component, then their current label.
    candidates = label_rows.join(moved, label_rows["component"] == moved["__old"], "left_semi").select(
        "id").distinct()
    current = newest_values(label_rows.join(lookup_side(candidates), "id"), ["id"])
    relabelled = current.join(moved, current["component"] == moved["__old"]).select(
        "id", F.col("__new").alias("component"))
    new_ids = touched.join(lab.select(F.col("__x").alias("id")), "id", "left_anti")
    fresh = new_ids.join(roots, new_ids["id"] == roots["__old"], "left").select(
        "id", F.coalesce("__new", "id").alias("component"))
    return relabelled.unionByName(fresh)


def stream_identity_components(spark: SparkSession, input_dir: str, job_dir: str,
                               files_per_batch: int | None = None, every: str | None = None,
                               max_rounds: int = graph.DEFAULT_MAX_ROUNDS,
                               compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep ``(id, component)`` current as rows arrive, merging people a row links.

    Batch ``n`` writes only the labels it changes (new ids and the ids of
    merged people) to a change log; the current labels are each id's newest
    version, and a snapshot every ``compact_every`` batches bounds what
    readers scan.  A retried batch rewrites its own partition.
    """
    rows = read_stream(spark, input_dir, AD_LOG_SCHEMA, files_per_batch).select(
        *[c for c, _ in ID_COLUMNS])
    path = f"{job_dir}/{LABELS}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        edges = cut_lineage(graph.identity_edges(batch))
        if exists(spark, path):
            history = log_rows(spark, path, _LABEL_SCHEMA, upto=batch_id - 1)
        else:
            history = spark.createDataFrame([], "id string, component string, batch_id long")
        changed = cut_lineage(merge_components(history, edges, max_rounds))
        write_batch(changed, path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_batch(cut_lineage(latest(spark, path, _LABEL_SCHEMA, ["id"], upto=batch_id)),
                        snapshot_path(path), batch_id)

    return run_stream(rows.writeStream.foreachBatch(merge), f"{job_dir}/{CHECKPOINT}", every,
                      lambda: latest(spark, path, _LABEL_SCHEMA, ["id"]))


WEIGHTS = "tag_weights"
_WEIGHT_KEYS = ["user_id", "day", "tag"]
_WEIGHT_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in _WEIGHT_KEYS],
                               T.StructField("weight", T.LongType())])


def _summed(weights: DataFrame) -> DataFrame:
    return weights.groupBy(*_WEIGHT_KEYS).agg(F.sum("weight").alias("weight"))


def streamed_profiles(spark: SparkSession, stored: DataFrame, job_dir: str) -> DataFrame:
    """The stored profiles with the weights that a profile stream has gathered so far."""
    return profile_ops.add_weights(stored, _summed(log_rows(spark, f"{job_dir}/{WEIGHTS}", _WEIGHT_SCHEMA)))


def stream_user_profiles(spark: SparkSession, input_dir: str, stored: DataFrame, apps: DataFrame,
                         stopwords: DataFrame, cache: DataFrame, job_dir: str,
                         files_per_batch: int | None = None, every: str | None = None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep profiles current as rows arrive: their tags add to what ``stored`` holds for
    the same user and day, and all other stored profiles stay as they are.

    Each batch writes only its own tag weights, and keeps no state; every
    ``compact_every`` batches these are summed up, which bounds what readers scan.
    A retried batch rewrites its own partition.
    """
    rows = read_stream(spark, input_dir, AD_LOG_SCHEMA, files_per_batch).select(*TAG_INPUT_COLUMNS)
    tagged = exploded_tags(rows, [primary_user_id().alias("user_id"), profile_day().alias("day")],
                           apps, stopwords, cache)
    path = f"{job_dir}/{WEIGHTS}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*_WEIGHT_KEYS).agg(F.count(F.lit(1)).alias("weight")), path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            own = read_log(spark, path, _WEIGHT_SCHEMA).where(F.col(BATCH_COL) == batch_id)
            earlier = log_rows(spark, path, _WEIGHT_SCHEMA, upto=batch_id - 1)
            write_batch(cut_lineage(_summed(earlier.unionByName(own))), snapshot_path(path), batch_id)

    return run_stream(tagged.writeStream.foreachBatch(merge), f"{job_dir}/{CHECKPOINT}", every,
                      lambda: streamed_profiles(spark, stored, job_dir))
