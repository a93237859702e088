"""Identity-resolution jobs: device-id graph, people and their profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions
from adpulse.functions.ids import ID_COLUMNS
from adpulse.operators import graph
from adpulse.operators.tags import tag_events
from adpulse.plans.reports import load_apps, load_log
from adpulse.plans.tagging import load_stopwords, tagged_rows_sql
from adpulse.sources.sinks import write_parquet
from adpulse.storage import cut_lineage, output_dir
from adpulse.streaming.common import BATCH_COL
from adpulse.streaming.jobs import merge_components

# Ids that many unrelated devices report: an all-zero IMEI and the all-zero
# advertising id, with their type prefixes.
PLACEHOLDER_IDS = ("IM000000000000000", "ID00000000-0000-0000-0000-000000000000")


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-id graph: a star from each row's first id to all its ids."""
    return graph.identity_edges(load_log(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str,
                        max_rounds: int = graph.DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Every device id labelled with the smallest id of its connected component."""
    return graph.id_components(load_log(spark, data_dir), max_rounds=max_rounds)


def identity_components_ignoring_ids(spark: SparkSession, data_dir: str,
                                     ignore_ids: Iterable[str] = PLACEHOLDER_IDS,
                                     max_rounds: int = graph.DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Components with placeholder ids (shared by unrelated devices) left out of the graph."""
    return graph.id_components(load_log(spark, data_dir), ignore_ids, max_rounds)


def identity_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's sorted ids and their count."""
    return graph.component_members(identity_components(spark, data_dir))


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people per id count, to spot over-merged identities."""
    return graph.size_histogram(identity_components(spark, data_dir))


def _tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load_log(spark, data_dir)
    needed = ["sessionid", "adspacetype", "adspacetypename", "appid", "appname", "client",
              "networkmannername", "ispname", "provincename", "cityname", "keywords",
              *[c for c, _ in ID_COLUMNS]]
    tagged = tag_events(log.select(*needed), load_apps(spark, data_dir, keep_trailing=False),
                        load_stopwords(spark, data_dir))
    return graph.row_ids(tagged).select("sessionid", "ids", "tags")


def identity_event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identified row with its person (component), ids and tags."""
    components = identity_components(spark, data_dir)
    return graph.identity_event_tags(_tagged_rows(spark, data_dir), components)


def identity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per person, flat: its ids (weight 0) and summed tag weights."""
    return graph.identity_profiles(identity_event_tags(spark, data_dir))


def advertiser_reach_frequency(spark: SparkSession, data_dir: str,
                               ignore_ids: Iterable[str] = PLACEHOLDER_IDS) -> DataFrame:
    """People per advertiser and number of impressions, a person's linked devices as one."""
    log = load_log(spark, data_dir)
    shown = log.where(conditions()[0]["impressions"])
    return graph.reach_frequency(shown, graph.id_components(log, ignore_ids), ignore_ids)


def merge_log_window(known: DataFrame, log: DataFrame) -> DataFrame:
    """``(id, old_component, component)`` after the rows of ``log`` join people already
    resolved as ``known`` (``id``, ``component``); ids new to them have no old component."""
    changed = cut_lineage(merge_components(known.withColumn(BATCH_COL, F.lit(0).cast("long")),
                                           cut_lineage(graph.identity_edges(log))))
    old = known.select("id", F.col("component").alias("old_component"))
    return old.join(changed, "id", "full").select(
        "id", "old_component", F.coalesce("component", "old_component").alias("component"))


def identity_components_incremental_merge(spark: SparkSession, data_dir: str, cut: str,
                                          labels: str | None = None) -> DataFrame:
    """Resolve the rows that arrived before ``cut``, save their labels, and merge the later
    rows from the saved labels alone."""
    log = load_log(spark, data_dir)
    labels = labels or f"{output_dir(spark, 'identity_merge')}/labels"
    write_parquet(graph.id_components(log.where(F.col("callbackdate") < cut)), labels)
    return merge_log_window(spark.read.parquet(labels), log.where(F.col("callbackdate") >= cut))


_ID_LIST = "[" + ", ".join(
    f"CASE WHEN regexp_matches(coalesce({c}, ''), '[^\\s]') THEN '{p}' || {c} END"
    for c, p in ID_COLUMNS) + "]"


def _edges_sql(ignore_ids: Iterable[str] = ()) -> str:
    keep = "x IS NOT NULL"
    ignored = list(ignore_ids)
    if ignored:
        keep += " AND x NOT IN (" + ", ".join(f"'{i}'" for i in ignored) + ")"
    return f"""(SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM (
  SELECT list_filter({_ID_LIST}, lambda x: {keep}) AS ids FROM ad_log) WHERE len(ids) > 0)"""


def components_sql(ignore_ids: Iterable[str] = ()) -> str:
    """Components by a recursive reachability query: each id's smallest reachable id."""
    edges = _edges_sql(ignore_ids)
    return f"""WITH RECURSIVE e AS (SELECT src, dst FROM {edges}
  UNION SELECT dst, src FROM {edges}),
reach(id, component) AS (SELECT DISTINCT dst, dst FROM e
  UNION SELECT e.dst, r.component FROM reach r JOIN e ON r.id = e.src)
SELECT id, min(component) AS component FROM reach GROUP BY id"""


_EDGES = _edges_sql()

IDENTITY_EDGES_SQL = f"SELECT src, dst FROM {_EDGES}"

IDENTITY_COMPONENTS_SQL = components_sql()

IDENTITY_COMPONENTS_IGNORING_IDS_SQL = components_sql(PLACEHOLDER_IDS)

COMPONENT_SIZES_SQL = f"""SELECT size, count(*)::BIGINT AS components FROM (
  SELECT component, count(*)::BIGINT AS size FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY 1) GROUP BY 1"""

COMPONENT_MEMBERS_SQL = f"""SELECT component, list_sort(list(id)) AS members, count(*)::BIGINT AS size
FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY 1"""


IDENTITY_EVENT_TAGS_SQL = f"""SELECT c.component, t.sessionid, t.ids AS user_ids, t.tags
FROM {tagged_rows_sql(False)} t JOIN ({IDENTITY_COMPONENTS_SQL}) c ON t.ids[1] = c.id
WHERE len(t.ids) > 0"""

IDENTITY_PROFILES_SQL = f"""WITH et AS ({IDENTITY_EVENT_TAGS_SQL})
SELECT component, 'id' AS kind, tag, 0::BIGINT AS weight
FROM (SELECT DISTINCT component, unnest(user_ids) AS tag FROM et)
UNION ALL
SELECT component, 'tag' AS kind, tag, count(*)::BIGINT AS weight
FROM (SELECT component, unnest(tags) AS tag FROM et) GROUP BY component, tag"""

REACH_FREQUENCY_SQL = f"""WITH people AS ({components_sql(PLACEHOLDER_IDS)}),
shown AS (
  SELECT advertisersid, list_filter({_ID_LIST}, lambda x: x IS NOT NULL AND x NOT IN {PLACEHOLDER_IDS})[1] AS id
  FROM ad_log WHERE requestmode IN (2, 3) AND iseffective = 1)
SELECT advertisersid, frequency, count(*)::BIGINT AS people
FROM (SELECT advertisersid, component, count(*)::BIGINT AS frequency FROM shown JOIN people USING (id) GROUP BY 1, 2)
GROUP BY 1, 2"""
