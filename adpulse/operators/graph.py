"""Device-identity graph: edges, connected components and per-person views.

Connected components use the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
every round is a grouped minimum and a join over the current edge set, and the
edge set converges to one star per component whose centre is the smallest id.
The number of rounds grows with log^2 of the graph size, not with its
diameter, so long chains and large hubs both finish in few rounds.  Each
round is checkpointed to cut lineage.  Hub ids (one id shared by a third of
all rows) only ever appear as grouped-minimum keys, which aggregate
partially before the shuffle, and as join keys.  The grouped side of each join is
dealt out evenly first, so that adaptive execution can split a skewed key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import ID_COLUMNS, all_user_ids
from adpulse.operators.lookup import spread_evenly
from adpulse.storage import cut_lineage

DEFAULT_MAX_ROUNDS = 60


def row_ids(log: DataFrame, ignore_ids: Iterable[str] = (), out: str = "ids") -> DataFrame:
    """Add the row's prefixed ids (priority order) without ``ignore_ids``."""
    ids = all_user_ids()
    ignored = list(ignore_ids)
    if ignored:
        ids = F.filter(ids, lambda x: ~x.isin(ignored))
    return log.withColumn(out, ids)


def identity_edges(log: DataFrame, ignore_ids: Iterable[str] = ()) -> DataFrame:
    """Distinct ``(src, dst)``: a star from each row's first id to all its ids, self-loop included."""
    ids = row_ids(log.select(*[c for c, _ in ID_COLUMNS]), ignore_ids).select("ids").where(
        F.size("ids") > 0)
    return ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(spread_evenly(low), "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller end; group by the larger end.
    directed = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    low = directed.groupBy("u").agg(F.min("v").alias("m"))
    to_min = directed.join(spread_evenly(low), "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return to_min.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # Edges point from larger to smaller ids.  In a star forest every source
    # has exactly one edge and no destination is itself a source.  Both tests
    # run as one grouped count per vertex, in a single job.
    ends = edges.select(F.col("src").alias("v"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        edges.select(F.col("dst").alias("v"), F.lit(0).alias("out"), F.lit(1).alias("inn")))
    per_vertex = ends.groupBy("v").agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
    bad = per_vertex.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0)))
    return bad.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest id connected to it (itself included).

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (direction is
    ignored, self-loops are dropped).  Raises ``RuntimeError`` when the edges
    do not settle into stars within ``max_rounds`` rounds.
    """
    current = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = cut_lineage(_small_star(_large_star(current)))
    else:
        if not _is_star_forest(current):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def id_components(log: DataFrame, ignore_ids: Iterable[str] = (),
                  max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Resolve the log's device ids into people: ``(id, component)`` per distinct id."""
    edges = cut_lineage(identity_edges(log, ignore_ids))
    vertices = edges.select(F.col("dst").alias("id"))
    return connected_components(vertices, edges, max_rounds)


def component_members(components: DataFrame) -> DataFrame:
    """``(component, members, size)``: the sorted distinct ids of each person.

    The member list of one person is one value, so a person merged through a
    placeholder id yields one long list; ignoring such ids keeps lists short.
    """
    return components.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("size"))


def size_histogram(components: DataFrame) -> DataFrame:
    """Number of components per component size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def identity_payloads(tagged: DataFrame) -> DataFrame:
    """``(id, tags)`` with one record per row and id: the row's first id carries all
    the row's ids at weight 0 and its tags at weight 1; the other ids carry an
    empty list, so each tag counts once per row."""
    rows = tagged.where(F.size("ids") > 0)
    entry_type = "array<struct<tag:string,weight:bigint>>"
    weighted = F.concat(
        F.transform("ids", lambda i: F.struct(i, F.lit(0).cast("long"))).cast(entry_type),
        F.transform("tags", lambda t: F.struct(t, F.lit(1).cast("long"))).cast(entry_type))
    empty = F.array().cast(entry_type)
    return rows.select(F.posexplode("ids").alias("pos", "id"), weighted.alias("__w")).select(
        "id", F.when(F.col("pos") == 0, F.col("__w")).otherwise(empty).alias("tags"))


def event_payloads(tagged: DataFrame) -> DataFrame:
    """One record per row and id: the first id carries the row's ids (weight 0) and
    its tags (weight 1); the other ids carry nothing, so tags count once."""
    return tagged.select("sessionid", "ids", "tags").where(F.size("ids") > 0)


def identity_event_tags(tagged: DataFrame, components: DataFrame) -> DataFrame:
    """Each identified row with its person, ids and tags (not aggregated)."""
    rows = event_payloads(tagged).withColumn("id", F.col("ids")[0])
    return rows.join(spread_evenly(components), "id").select("component", "sessionid",
                                              F.col("ids").alias("user_ids"), "tags")


def identity_profiles(event_tags: DataFrame) -> DataFrame:
    """Flat person profiles: ``(component, kind, tag, weight)``.

    ``kind`` is ``id`` for each distinct id of the person (weight 0) and
    ``tag`` for each tag with its summed weight over the person's rows.  Ids
    and tags are exploded together from one pass over the rows and reduced by
    one grouped sum (partial aggregation absorbs a person's repeated entries).
    """
    entry_type = "array<struct<kind:string,tag:string,weight:bigint>>"
    ids = F.transform("user_ids", lambda i: F.struct(F.lit("id"), i, F.lit(0).cast("long")))
    tags = F.transform("tags", lambda t: F.struct(F.lit("tag"), t, F.lit(1).cast("long")))
    entries = event_tags.select("component", F.inline(F.concat(ids.cast(entry_type),
                                                               tags.cast(entry_type))))
    return entries.groupBy("component", "kind", "tag").agg(
        F.sum("weight").cast("long").alias("weight"))


def reach_frequency(impressions: DataFrame, components: DataFrame, ignore_ids: Iterable[str] = ()) -> DataFrame:
    """``(advertisersid, frequency, people)``: how many people saw an advertiser how often.

    Impressions are counted per advertiser and first id before they meet the people, so a
    busy device is one row in the join.  Rows without ids belong to no one.
    """
    seen = row_ids(impressions, ignore_ids).where(F.size("ids") > 0).groupBy(
        "advertisersid", F.col("ids")[0].alias("id")).agg(F.count(F.lit(1)).alias("n"))
    people = seen.join(spread_evenly(components), "id").groupBy("advertisersid", "component").agg(
        F.sum("n").alias("frequency"))
    return people.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("people"))
