"""Reference SQL for the deterministic queries, written for DuckDB.

Each constant states, in plain SQL over the tables ``weather_obs``, ``town_population`` and
``weather_csv_lines`` (registered as views under those names), what the query of the same name
in :mod:`seasonvar.plans.queries` returns. The tests run both and compare the rows. The text
rules are spelled out the same way as in :mod:`seasonvar.functions.casts`: DuckDB's own casts
round where the rules truncate and reject one-digit months, so they cannot be used as they are.
"""

from __future__ import annotations


def int_rule(x: str) -> str:
    """Integer rule: plain decimal text, truncated toward zero, NULL outside 32 bits."""
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?)', 1) || '0' || "
        f"regexp_extract({x}, '^\\s*[+-]?(\\d*)', 1) AS INTEGER) END"
    )


def double_rule(x: str) -> str:
    """Decimal rule: plain decimal text as a double, not truncated."""
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') "
        f"THEN TRY_CAST({x} AS DOUBLE) END"
    )


_DATE_PARTS = "'^\\s*(\\d{4})(?:-(\\d{1,2})(?:-(\\d{1,2}))?)?(?:[T ]|\\s*$)'"


def date_rule(x: str) -> str:
    """Date rule: leading YYYY[-M[-D]] followed by nothing, 'T' or a space."""
    y = f"regexp_extract({x}, {_DATE_PARTS}, 1)"
    m = f"coalesce(nullif(regexp_extract({x}, {_DATE_PARTS}, 2), ''), '1')"
    d = f"coalesce(nullif(regexp_extract({x}, {_DATE_PARTS}, 3), ''), '1')"
    return f"CASE WHEN {y} <> '' THEN TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE) END"


def _observations(measure: str = "int") -> str:
    rule = int_rule if measure == "int" else double_rule
    return f"""
  SELECT Date, Communes, CodePostal, Temperature,
         CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month
  FROM (SELECT {date_rule('obs_time')} AS Date,
               town_name AS Communes,
               town_code AS CodePostal,
               {rule('temperature')} AS Temperature
        FROM weather_obs)"""


_DIMENSION = f"""
  SELECT {int_rule('CODGEO')} AS CodePostal, {int_rule('Population')} AS Population
  FROM town_population"""


def _large_town_rows(measure: str = "int", code_match: str = "int") -> str:
    if code_match == "int":
        dim = _DIMENSION
        key = int_rule("o.CodePostal")
    else:
        dim = f"SELECT CODGEO AS CodePostal, {int_rule('Population')} AS Population FROM town_population"
        key = "o.CodePostal"
    return f"""
  SELECT o.CodePostal, o.Date, o.Communes, o.Temperature, o.year, o.month, d.Population
  FROM ({_observations(measure)}) o JOIN ({dim}) d ON {key} = d.CodePostal
  WHERE o.Communes IS NOT NULL AND d.Population >= 1000"""


def _monthly(entity: str = "Communes", measure: str = "int", code_match: str = "int") -> str:
    return f"""
  SELECT {entity}, year, month, avg(Temperature) AS avg_temp,
         min(Temperature) AS min_temp, max(Temperature) AS max_temp
  FROM ({_large_town_rows(measure, code_match)})
  GROUP BY {entity}, year, month"""


def _features(entity: str = "Communes", measure: str = "int", code_match: str = "int") -> str:
    return f"""
SELECT {entity}, month,
       stddev_samp(avg_temp) AS std_avg_temp,
       stddev_samp(min_temp) AS std_min_temp,
       stddev_samp(max_temp) AS std_max_temp
FROM ({_monthly(entity, measure, code_match)})
GROUP BY {entity}, month"""


CLEAN_OBSERVATIONS_SQL = f"SELECT * FROM ({_observations()})"

CLEAN_DIMENSION_SQL = f"SELECT * FROM ({_DIMENSION})"

NAMED_OBSERVATIONS_SQL = f"SELECT * FROM ({_observations()}) WHERE Communes IS NOT NULL"

CAST_DATE_SQL = f"""
SELECT raw, {date_rule('raw')} AS obs_date
FROM (SELECT DISTINCT obs_time AS raw FROM weather_obs)"""

YEAR_MONTH_SQL = f"""
SELECT raw, obs_date, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month
FROM ({CAST_DATE_SQL})"""

CAST_INT_TRUNCATE_SQL = f"""
SELECT raw, {int_rule('raw')} AS value
FROM (SELECT temperature AS raw FROM weather_obs
      UNION SELECT CODGEO FROM town_population
      UNION SELECT Population FROM town_population)
WHERE raw IS NOT NULL"""

SANITIZED_HEADER_SQL = """
SELECT CAST(position AS INTEGER) AS position, source_name,
       translate(source_name, ' ,;{}()' || chr(10) || chr(9) || '=', '__________') AS column_name
FROM (SELECT unnest(generate_series(1, len(parts))) AS position, unnest(parts) AS source_name
      FROM (SELECT string_split(line, ';') AS parts FROM weather_csv_lines WHERE line_no = 0))"""

LEFT_JOIN_ENRICH_SQL = f"""
SELECT o.CodePostal, o.Date, o.Communes, o.Temperature, o.year, o.month, d.Population
FROM ({_observations()}) o
LEFT JOIN ({_DIMENSION}) d ON {int_rule('o.CodePostal')} = d.CodePostal
WHERE o.Communes IS NOT NULL"""

LARGE_TOWN_OBSERVATIONS_SQL = f"SELECT * FROM ({_large_town_rows()})"

MONTHLY_STATS_SQL = f"SELECT * FROM ({_monthly()})"

VARIABILITY_FEATURES_SQL = _features()

VARIABILITY_FEATURES_BY_CODE_SQL = _features(entity="CodePostal")

VARIABILITY_FEATURES_DOUBLE_SQL = _features(measure="double")

VARIABILITY_FEATURES_TEXT_CODES_SQL = _features(code_match="text")

COMPLETE_FEATURE_VECTORS_SQL = f"""
SELECT Communes, month, std_avg_temp AS vec_avg, std_min_temp AS vec_min, std_max_temp AS vec_max
FROM ({VARIABILITY_FEATURES_SQL})
WHERE std_avg_temp IS NOT NULL AND std_min_temp IS NOT NULL AND std_max_temp IS NOT NULL"""

READINGS_TABLE_SQL = "SELECT * FROM weather_obs"

ENRICHMENT_COVERAGE_SQL = f"""
SELECT outcome, count(*) AS rows, count(DISTINCT CodePostal) AS codes
FROM (SELECT o.CodePostal,
             CASE WHEN o.CodePostal IS NULL THEN 'missing_code'
                  WHEN {double_rule('o.CodePostal')} IS NULL THEN 'non_numeric_code'
                  WHEN d.CodePostal IS NULL THEN 'unmatched_code'
                  WHEN d.Population IS NULL THEN 'unknown_population'
                  WHEN d.Population < 1000 THEN 'small_town'
                  ELSE 'large_town' END AS outcome
      FROM ({_observations()}) o
      LEFT JOIN ({_DIMENSION}) d ON {int_rule('o.CodePostal')} = d.CodePostal
      WHERE o.Communes IS NOT NULL)
GROUP BY outcome"""


def _latest(query: str) -> str:
    """The query over each delivered reading's latest version instead of the stored readings."""
    return query.replace(
        "FROM weather_obs",
        "FROM (SELECT * FROM weather_deliveries QUALIFY row_number() OVER "
        "(PARTITION BY station_id, obs_time ORDER BY arrival_no DESC) = 1)",
    )


VARIABILITY_FEATURES_DEDUPLICATED_SQL = _latest(VARIABILITY_FEATURES_SQL)

_KNOWN_MONTHS = f"""
  SELECT * FROM ({_latest(MONTHLY_STATS_SQL)})
  WHERE year IS NOT NULL AND month IS NOT NULL AND avg_temp IS NOT NULL"""

TEMPERATURE_TRENDS_SQL = f"""
SELECT Communes, month, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       avg(avg_temp) AS mean_temp, CASE WHEN count(*) > 1 THEN regr_slope(avg_temp, year) END AS trend
FROM ({_KNOWN_MONTHS})
GROUP BY Communes, month"""

MONTHLY_ANOMALIES_SQL = f"""
SELECT a.Communes, a.year, a.month, any_value(a.avg_temp) AS avg_temp, avg(b.avg_temp) AS usual_temp,
       any_value(a.avg_temp) - avg(b.avg_temp) AS anomaly
FROM ({_KNOWN_MONTHS}) a LEFT JOIN ({_KNOWN_MONTHS}) b
  ON a.Communes = b.Communes AND a.month = b.month AND a.year <> b.year
GROUP BY a.Communes, a.year, a.month"""
