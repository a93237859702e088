"""Jobs about people, a person being all device ids that log rows link."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.funnel import conditions
from adpulse.functions.ids import ANONYMOUS_USER
from adpulse.operators import graph
from adpulse.operators.lookup import lookup_side
from adpulse.plans.identity import PLACEHOLDER_IDS, _ID_LIST, components_sql
from adpulse.plans.profiles import load_store
from adpulse.plans.reports import load_log
from adpulse.sources.sinks import write_parquet
from adpulse.storage import cut_lineage, output_dir

# Values that no request can erase, as unrelated people share them.
SHARED_IDS = (*PLACEHOLDER_IDS, ANONYMOUS_USER)


def erase_people(spark: SparkSession, data_dir: str, requested: DataFrame, folder: str | None = None,
                 shared_ids: Iterable[str] = SHARED_IDS) -> DataFrame:
    """Write the bid log and the profile store without the people who own the ``requested`` ids
    (column ``id``), and report per requested id what was erased.

    A person's rows go whichever of the person's ids they hold.  An id that the log lacks is a
    person of its own.  ``shared_ids`` belong to no one, even if requested."""
    folder, shared = folder or output_dir(spark, "erase_people"), list(shared_ids)
    log, store = load_log(spark, data_dir), load_store(spark, data_dir)
    asked = cut_lineage(requested.select("id").where(F.col("id").isNotNull() & ~F.col("id").isin(shared)).distinct())
    people = cut_lineage(graph.id_components(log, shared))
    persons = cut_lineage(asked.join(lookup_side(people), "id", "left").select(
        "id", F.coalesce("component", "id").alias("person")))
    leaving = persons.select("person").distinct()
    theirs = people.withColumnRenamed("component", "person").join(lookup_side(leaving), "person", "left_semi")
    erased = cut_lineage(theirs.select("id", "person").unionByName(persons).distinct())

    rows = graph.row_ids(log, shared, out="__ids").withColumn("id", F.get("__ids", F.lit(0))).drop("__ids")
    write_parquet(rows.join(lookup_side(erased.select("id")), "id", "left_anti").drop("id"), f"{folder}/ad_log")
    gone = F.col("user_id") == F.col("id")
    write_parquet(store.join(lookup_side(erased.select("id")), gone, "left_anti"), f"{folder}/profile_store")

    found = erased.select("id", "person", F.lit(1).alias("ids"), F.lit(0).alias("log_rows"), F.lit(0).alias("profile_rows"))
    log_rows = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).join(lookup_side(erased), "id").select(
        "id", "person", F.lit(0).alias("ids"), F.col("n").alias("log_rows"), F.lit(0).alias("profile_rows"))
    profile_rows = store.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(
        lookup_side(erased), "id").select("id", "person", F.lit(0).alias("ids"), F.lit(0).alias("log_rows"),
                                          F.col("n").alias("profile_rows"))
    sums = found.unionByName(log_rows).unionByName(profile_rows).groupBy("person").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("ids", "log_rows", "profile_rows")])
    return persons.join(lookup_side(sums), "person").select("id", "person", "ids", "log_rows", "profile_rows")


def erase_people_sql(requested: str) -> str:
    """Reference SQL of ``erase_people``; ``requested`` selects the ids."""
    shared = "(" + ", ".join(f"'{i}'" for i in SHARED_IDS) + ")"
    return f"""WITH people AS ({components_sql(SHARED_IDS)}),
asked AS (SELECT DISTINCT id FROM ({requested}) WHERE id NOT IN {shared}),
persons AS (SELECT id, coalesce(component, id) AS person FROM asked LEFT JOIN people USING (id)),
members AS (SELECT id, component AS person FROM people UNION SELECT id, person FROM persons),
log_side AS (SELECT m.person, count(*) AS n FROM ad_log
  JOIN members m ON list_filter({_ID_LIST}, lambda x: x IS NOT NULL AND x NOT IN {shared})[1] = m.id GROUP BY 1),
store_side AS (SELECT m.person, count(*) AS n FROM profile_store s JOIN members m ON s.user_id = m.id GROUP BY 1),
sizes AS (SELECT person, count(*) AS n FROM members GROUP BY 1)
SELECT id, p.person, s.n::BIGINT AS ids, coalesce(l.n, 0)::BIGINT AS log_rows, coalesce(r.n, 0)::BIGINT AS profile_rows
FROM persons p JOIN sizes s USING (person) LEFT JOIN log_side l USING (person) LEFT JOIN store_side r USING (person)"""


def app_audience_overlap(spark: SparkSession, data_dir: str, ignore_ids: Iterable[str] = PLACEHOLDER_IDS) -> DataFrame:
    """How many people each two apps share, beside the size of each one's audience.

    A person's apps are first collected, and people with the same apps are counted together,
    so pairs are made once for each different set of apps and not for each person."""
    log = load_log(spark, data_dir)
    shown = graph.row_ids(log.where(conditions()[0]["impressions"]), ignore_ids).select(
        F.get("ids", F.lit(0)).alias("id"), "appid").distinct()
    seen = cut_lineage(shown.join(lookup_side(graph.id_components(log, ignore_ids)), "id").select(
        "component", "appid").distinct())
    sets = seen.groupBy("component").agg(F.sort_array(F.collect_list("appid")).alias("apps")).groupBy("apps").agg(
        F.count(F.lit(1)).alias("people"))
    first = sets.where(F.size("apps") > 1).select("people", "apps", F.posexplode("apps").alias("at", "app_a"))
    pairs = first.select("people", "app_a", F.explode(F.slice("apps", F.col("at") + 2, F.size("apps"))).alias("app_b"))
    shared = pairs.groupBy("app_a", "app_b").agg(F.sum("people").alias("shared"))
    sizes = cut_lineage(seen.groupBy("appid").agg(F.count(F.lit(1)).alias("people")))

    def size_of(app: str, out: str) -> DataFrame:
        return lookup_side(sizes.select(F.col("appid").alias(app), F.col("people").alias(out)))
    return shared.join(size_of("app_a", "people_a"), "app_a").join(size_of("app_b", "people_b"), "app_b").select(
        "app_a", "app_b", "people_a", "people_b", "shared")


AUDIENCE_OVERLAP_SQL = f"""WITH people AS ({components_sql(PLACEHOLDER_IDS)}),
seen AS (SELECT DISTINCT component, appid FROM (
  SELECT appid, list_filter({_ID_LIST}, lambda x: x IS NOT NULL AND x NOT IN {PLACEHOLDER_IDS})[1] AS id
  FROM ad_log WHERE requestmode IN (2, 3) AND iseffective = 1) JOIN people USING (id)),
sizes AS (SELECT appid, count(*)::BIGINT AS n FROM seen GROUP BY 1)
SELECT app_a, app_b, a.n AS people_a, b.n AS people_b, shared FROM (
  SELECT x.appid AS app_a, y.appid AS app_b, count(*)::BIGINT AS shared
  FROM seen x JOIN seen y ON x.component = y.component AND x.appid < y.appid GROUP BY 1, 2)
JOIN sizes a ON a.appid = app_a JOIN sizes b ON b.appid = app_b"""
