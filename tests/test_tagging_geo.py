import os

import pytest

from adpulse.plans import tagging


def test_large_stop_list_path_matches_small(spark, data_dir, monkeypatch):
    from adpulse.operators import lookup, tags
    path = data_dir("odd")
    log = tagging.load_log(spark, path).select("sessionid", "keywords")
    stop = tagging.load_stopwords(spark, path)
    small = tags.with_kept_keywords(log, stop).select("sessionid", "kept_words")
    monkeypatch.setattr(tags, "small_word_list", lambda w: lookup.small_word_list(w, limit=0))
    large = tags.with_kept_keywords(log, stop).select("sessionid", "kept_words")
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_cache_join_same_result_above_broadcast_bound(spark, data_dir):
    path = data_dir("odd")
    small = tagging.business_area_tags(spark, path)
    expected = [tuple(r) for r in small.collect()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = tagging.business_area_tags(spark, path)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert sorted(map(str, (tuple(r) for r in large.collect()))) == sorted(map(str, expected))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
