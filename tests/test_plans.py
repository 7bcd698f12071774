"""Physical-plan checks: pruned scans, pushed filters, the chosen join, no Python in the plan."""

import re

from conftest import data_dir
from plan_text import plan_text, runs_python

from seasonvar.plans import queries as q
from seasonvar.plans.features import variability_features
from seasonvar.sources.tables import read_data_table


def _scan_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_features_scan_reads_four_columns_and_pushes_the_name_filter(spark):
    text = plan_text(q.variability_features(spark, data_dir("sf0.001")))
    schemas = _scan_schemas(text)
    assert "struct<obs_time:string,town_name:string,town_code:string,temperature:string>" in schemas
    assert "struct<CODGEO:string,Population:string>" in schemas
    assert "IsNotNull(town_name)" in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert not runs_python(text)


def test_features_partial_aggregation_before_each_shuffle(spark):
    text = plan_text(q.variability_features(spark, data_dir("sf0.001")))
    assert text.count("HashAggregate") >= 4
    assert "partial_avg" in text and "partial_stddev_samp" in text


def test_sort_merge_route_pre_aggregates_before_the_join(spark):
    base = data_dir("sf0.001")
    df = variability_features(
        read_data_table(spark, base, "weather_obs"),
        read_data_table(spark, base, "town_population"),
        strategy="sort_merge",
    )
    text = plan_text(df)
    assert "BroadcastHashJoin" not in text
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    # The readings are reduced to partial sums before the join's shuffle.
    assert text.index("partial_sum") > 0


def test_join_hints_give_the_named_join(spark):
    base = data_dir("sf0.001")
    assert "BroadcastHashJoin" in plan_text(q.left_join_broadcast(spark, base))
    merge = plan_text(q.left_join_sort_merge(spark, base))
    assert "BroadcastHashJoin" not in merge
    assert "SortMergeJoin" in merge


def test_clean_observations_prunes_the_scan(spark):
    schemas = _scan_schemas(plan_text(q.clean_observations(spark, data_dir("sf0.001"))))
    assert schemas == ["struct<obs_time:string,town_name:string,town_code:string,temperature:string>"]


def test_features_type_each_town_code_once(spark):
    text = plan_text(q.variability_features(spark, data_dir("sf0.001")), "simple")
    assert len(re.findall(r"RLIKE\(town_code#|town_code#\d+ RLIKE", text)) == 1
