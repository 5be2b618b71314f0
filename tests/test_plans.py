"""Physical plan shapes: pruning and pushdown reach the scan; no Python or cartesian steps."""

from __future__ import annotations

from tessera.plans import catalog, service


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_pushes_filters_and_prunes(spark, sf001):
    plan = _plan(catalog.latest_payloads(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(payload)" in plan
    assert "attempt" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_catalog_and_history_queries_stay_in_the_jvm(spark, sf001):
    for df in (catalog.above_average_multi_category(spark, sf001), catalog.exclusive_traits(spark, sf001),
               catalog.weighted_top_k(spark, sf001), service.validate_requests(spark, sf001),
               service.top_span_texts(spark, sf001), service.label_distribution_by_version(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(catalog.weighted_top_k(spark, sf001))


def test_live_records_are_found_by_a_pushed_time_filter(spark, sf001):
    assert "GreaterThan(ts," in _plan(service.history_retention(spark, sf001))


def test_versions_and_coverage_shuffle_no_long_columns(spark, sf001):
    read = lambda df: _plan(df).split("ReadSchema:")
    assert all("text" not in part.split("\n")[0] for part in read(service.version_at_request(spark, sf001))[1:])
    assert all("error" not in part.split("\n")[0] for part in read(catalog.crawl_coverage(spark, sf001))[1:])
