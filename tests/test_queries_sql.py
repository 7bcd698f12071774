"""Each ready-made query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest
from compare import duckdb_rows, same_rows
from conftest import data_dir

from seasonvar.functions import safe_name
from seasonvar.plans import queries as q
from seasonvar.plans import reference_sql as sql

CASES = [
    ("clean_observations", sql.CLEAN_OBSERVATIONS_SQL),
    ("clean_dimension", sql.CLEAN_DIMENSION_SQL),
    ("filter_not_null", sql.NAMED_OBSERVATIONS_SQL),
    ("cast_date", sql.CAST_DATE_SQL),
    ("year_month", sql.YEAR_MONTH_SQL),
    ("cast_int_truncate", sql.CAST_INT_TRUNCATE_SQL),
    ("sanitize_column_names", sql.SANITIZED_HEADER_SQL),
    ("left_join_enrich", sql.LEFT_JOIN_ENRICH_SQL),
    ("left_join_broadcast", sql.LEFT_JOIN_ENRICH_SQL),
    ("left_join_sort_merge", sql.LEFT_JOIN_ENRICH_SQL),
    ("large_town_observations", sql.LARGE_TOWN_OBSERVATIONS_SQL),
    ("filter_threshold", sql.LARGE_TOWN_OBSERVATIONS_SQL),
    ("monthly_stats", sql.MONTHLY_STATS_SQL),
    ("year_over_year_stddev", sql.VARIABILITY_FEATURES_SQL),
    ("variability_features", sql.VARIABILITY_FEATURES_SQL),
    ("variability_features_by_code", sql.VARIABILITY_FEATURES_BY_CODE_SQL),
    ("variability_features_double", sql.VARIABILITY_FEATURES_DOUBLE_SQL),
    ("variability_features_text_codes", sql.VARIABILITY_FEATURES_TEXT_CODES_SQL),
    ("persist_features", sql.VARIABILITY_FEATURES_SQL),
    ("parquet_sink", sql.VARIABILITY_FEATURES_SQL),
    ("csv_sink", sql.VARIABILITY_FEATURES_SQL),
    ("assemble_features", sql.COMPLETE_FEATURE_VECTORS_SQL),
    ("parquet_scan", sql.READINGS_TABLE_SQL),
    ("enrichment_coverage", sql.ENRICHMENT_COVERAGE_SQL),
    ("variability_features_deduplicated", sql.VARIABILITY_FEATURES_DEDUPLICATED_SQL),
    ("temperature_trends", sql.TEMPERATURE_TRENDS_SQL),
    ("monthly_anomalies", sql.MONTHLY_ANOMALIES_SQL),
    ("variability_features_incremental", sql.VARIABILITY_FEATURES_SQL),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query_sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query_sql):
    base = data_dir(folder)
    got = getattr(q, name)(spark, base).toPandas()
    expected = duckdb_rows(base, query_sql)
    problem = same_rows(got, expected)
    assert problem is None, problem


def test_features_at_larger_scale(spark):
    base = data_dir("sf0.01")
    got = q.variability_features(spark, base).toPandas()
    assert same_rows(got, duckdb_rows(base, sql.VARIABILITY_FEATURES_SQL)) is None


def test_sanitized_header_is_idempotent(spark):
    rows = sorted(q.sanitize_column_names(spark, data_dir("sf0.001")).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(safe_name(r.column_name) == r.column_name for r in rows)


def test_sanitized_header_fails_on_collision(spark, tmp_path):
    # An invented header whose first two names become equal once sanitized.
    lines = spark.createDataFrame([(0, "a b;a(b;c"), (1, "1;2;3")], "line_no bigint, line string")
    lines.write.parquet(str(tmp_path / "weather_csv_lines.parquet"))
    with pytest.raises(Exception, match="collide"):
        q.sanitize_column_names(spark, str(tmp_path)).collect()
