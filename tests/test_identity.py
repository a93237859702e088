import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adpulse.functions.ids import ID_COLUMNS
from adpulse.operators import graph
from adpulse.plans import identity
from tests.oracle import assert_same_rows


def union_find_components(rows, ignore=()):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        ids = [i for i in ids if i not in ignore]
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in parent}


def log_ids(path):
    t = pq.read_table(f"{path}/ad_log.parquet", columns=[c for c, _ in ID_COLUMNS]).to_pylist()
    out = []
    for r in t:
        out.append([p + r[c] for c, p in ID_COLUMNS if r[c] is not None and r[c].strip(" \t\n\r\f\v　")])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    path = data_dir(scale)
    expected = union_find_components(log_ids(path))
    got = {r["id"]: r["component"] for r in identity.identity_components(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_ignoring_placeholders(spark, data_dir, scale):
    path = data_dir(scale)
    expected = union_find_components(log_ids(path), set(identity.PLACEHOLDER_IDS))
    got = {r["id"]: r["component"]
           for r in identity.identity_components_ignoring_ids(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_edges_and_histogram_match_reference_sql(spark, data_dir, scale):
    path = data_dir(scale)
    assert_same_rows(identity.identity_edges(spark, path), identity.IDENTITY_EDGES_SQL, path)
    hist = identity.component_size_histogram(spark, path)
    ids = identity.identity_components(spark, path).count()
    assert hist.select(F.sum(F.col("size") * F.col("components"))).first()[0] == ids


def test_small_graph_components(spark):
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138),
             (5, 158), (7, 158)]
    e = spark.createDataFrame([(f"v{a:03d}", f"v{b:03d}") for a, b in edges], "src string, dst string")
    v = spark.createDataFrame([(f"v{i:03d}",) for i in [1, 2, 5, 6, 7, 9, 16, 21, 44, 133, 138, 158, 999]],
                              "id string")
    got = {r["id"]: r["component"] for r in graph.connected_components(v, e).collect()}
    first = {f"v{i:03d}" for i in [1, 2, 6, 9, 16, 21, 44, 133, 138]}
    assert {k for k, c in got.items() if c == "v001"} == first
    assert {k for k, c in got.items() if c == "v005"} == {"v005", "v007", "v158"}
    assert got["v999"] == "v999"


def test_long_chain_and_hub_converge(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    hub = [("h", f"s{i:04d}") for i in range(500)]
    e = spark.createDataFrame(chain + hub, "src string, dst string")
    v = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id")))
    got = {r["id"]: r["component"] for r in graph.connected_components(v, e).collect()}
    assert all(got[f"c{i:04d}"] == "c0000" for i in range(301))
    assert got["h"] == "h" and all(got[f"s{i:04d}"] == "h" for i in range(500))


def test_colliding_hashes_stay_apart(spark):
    # 'IMAa' and 'IMBB' share a Java string hash; they must remain two people.
    e = spark.createDataFrame([("IMAa", "IMAa"), ("IMBB", "IMBB")], "src string, dst string")
    got = {r["id"]: r["component"]
           for r in graph.connected_components(e.select(F.col("src").alias("id")), e).collect()}
    assert got == {"IMAa": "IMAa", "IMBB": "IMBB"}


def test_round_limit_raises(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(200)]
    e = spark.createDataFrame(chain, "src string, dst string")
    with pytest.raises(RuntimeError):
        graph.connected_components(e.select(F.col("src").alias("id")), e, max_rounds=1)


@pytest.mark.parametrize("scale", ["odd"])
def test_identity_profiles_conserve_tag_weight(spark, data_dir, scale):
    path = data_dir(scale)
    events = identity.identity_event_tags(spark, path)
    n_tags = events.select(F.sum(F.size("tags"))).first()[0]
    prof = identity.identity_profiles(spark, path)
    assert prof.where("kind = 'tag'").select(F.sum("weight")).first()[0] == n_tags
    n_ids = identity.identity_components(spark, path).count()
    assert prof.where("kind = 'id'").count() == n_ids


def test_payloads_count_each_tag_once(spark):
    # Made-up tagged rows: ids in priority order and tags.
    rows = [(["IMa", "MCb"], ["LC01", "Kxyz"]), (["MCb"], ["LC01"]), ([], ["LC02"])]
    tagged = spark.createDataFrame(rows, "ids array<string>, tags array<string>")
    got = [(r["id"], [tuple(t) for t in r["tags"]]) for r in graph.identity_payloads(tagged).collect()]
    assert got == [("IMa", [("IMa", 0), ("MCb", 0), ("LC01", 1), ("Kxyz", 1)]), ("MCb", []),
                   ("MCb", [("MCb", 0), ("LC01", 1)])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_reference_sql(spark, data_dir, scale):
    path = data_dir(scale)
    assert_same_rows(identity.identity_components(spark, path), identity.IDENTITY_COMPONENTS_SQL, path)
    assert_same_rows(identity.identity_components_ignoring_ids(spark, path),
                     identity.IDENTITY_COMPONENTS_IGNORING_IDS_SQL, path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_tags_and_profiles_match_reference_sql(spark, data_dir, scale):
    path = data_dir(scale)
    assert_same_rows(identity.identity_event_tags(spark, path), identity.IDENTITY_EVENT_TAGS_SQL, path)
    assert_same_rows(identity.identity_profiles(spark, path), identity.IDENTITY_PROFILES_SQL, path)


def test_empty_graph(spark):
    e = spark.createDataFrame([], "src string, dst string")
    v = spark.createDataFrame([("solo",)], "id string")
    assert [tuple(r) for r in graph.connected_components(v, e).collect()] == [("solo", "solo")]
    assert graph.connected_components(v.limit(0), e).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_matches_reference_sql(spark, data_dir, scale):
    path = data_dir(scale)
    assert_same_rows(identity.advertiser_reach_frequency(spark, path), identity.REACH_FREQUENCY_SQL, path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merging_a_second_window_equals_resolving_all(spark, data_dir, scale):
    path, cut = data_dir(scale), "2026-03-16"
    log = identity.load_log(spark, path)
    early = {r[0]: r[1] for r in graph.id_components(log.where(F.col("callbackdate") < cut)).collect()}
    rows = identity.identity_components_incremental_merge(spark, path, cut).collect()
    assert {r["id"]: r["component"] for r in rows} == union_find_components(log_ids(path))
    assert len(rows) == len({r["id"] for r in rows})
    assert {r["id"]: r["old_component"] for r in rows if r["old_component"] is not None} == early
