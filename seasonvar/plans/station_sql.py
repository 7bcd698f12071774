"""Reference SQL for the jobs over stations, written for DuckDB like :mod:`seasonvar.plans.reference_sql`."""

from __future__ import annotations

from seasonvar.plans.reference_sql import date_rule, double_rule

_DAY, _TEMPERATURE = date_rule("obs_time"), double_rule("temperature")

REPORTING_GAPS_SQL = f"""
SELECT station_id, CAST(day + 1 AS DATE) AS first_day, CAST(following - 1 AS DATE) AS last_day,
       following - day - 1 AS days
FROM (SELECT station_id, day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS following
      FROM (SELECT DISTINCT station_id, {_DAY} AS day FROM weather_deliveries
            WHERE {_DAY} IS NOT NULL AND {_TEMPERATURE} IS NOT NULL))
WHERE following - day > 1"""

HEAT_WAVES_SQL = f"""
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(highest) AS peak
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run
      FROM (SELECT station_id, {_DAY} AS day, max({_TEMPERATURE}) AS highest
            FROM (SELECT * FROM weather_deliveries QUALIFY row_number() OVER
                  (PARTITION BY station_id, obs_time ORDER BY arrival_no DESC) = 1)
            GROUP BY ALL)
      WHERE highest >= 298.15 AND day IS NOT NULL)
GROUP BY station_id, run
HAVING count(*) >= 3"""

_POSITIONS = f"""
  SELECT * FROM (SELECT station_id, {double_rule('latitude')} AS lat, {double_rule('longitude')} AS lon, count(*) AS n
                 FROM weather_obs GROUP BY ALL)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n DESC, lat, lon) = 1"""

NEAREST_STATIONS_SQL = f"""
SELECT station_id, CAST(row_number() OVER nearest AS INTEGER) AS rank, neighbour_id, distance_km
FROM (SELECT a.station_id, b.station_id AS neighbour_id,
             2 * 6371 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS distance_km
      FROM ({_POSITIONS}) a JOIN ({_POSITIONS}) b ON a.station_id <> b.station_id)
WINDOW nearest AS (PARTITION BY station_id ORDER BY round(distance_km, 9), neighbour_id)
QUALIFY row_number() OVER nearest <= 5"""
