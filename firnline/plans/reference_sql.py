"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over views named after the raw tables
(``snow_readings``, ``snow_stations``, ``flow_readings``, ``oni_seasons``,
``pdo_wide``, ...).  The tests run them in DuckDB and compare with the Spark
jobs.  They are written independently of the Spark code, from the rules in
the job docstrings.

Exact rounded means are computed on integers: with ``s`` the sum in
hundredths and ``n`` the count, the mean rounded half away from zero is
``sign(s) * ((2|s| + n) // 2n)`` hundredths (DuckDB's decimal average is a
double and can round a tie the wrong way).
"""

from __future__ import annotations


def _hundredths(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def rounded_mean(col: str, over: str = "") -> str:
    """Exact mean of a 2-place decimal, rounded half away from zero, as DECIMAL(10,2)."""
    s = f"sum({_hundredths(col)}){over}"
    n = f"count({col}){over}"
    return (f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS BIGINT) * 0.01 "
            f"AS DECIMAL(10,2))")


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


_SEASONS = "['DJF','JFM','FMA','MAM','AMJ','MJJ','JJA','JAS','ASO','SON','OND','NDJ']"

# Curated tables as common table expressions.
BASE = f"""
WITH
dim AS (
  SELECT station_id, station_name, huc, elevation_ft FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id
      ORDER BY station_name NULLS LAST, huc NULLS LAST, elevation_ft NULLS LAST) AS rn
    FROM snow_stations WHERE station_id IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date
      ORDER BY received_at DESC NULLS LAST, reading_seq DESC) AS rn
    FROM snow_readings) WHERE rn = 1),
cleaned AS (
  SELECT reading_seq, station_id, date,
    nullif(swe_in, -99.90) AS swe_in, nullif(precip_in, -99.90) AS precip_in,
    nullif(snow_depth_in, -99.90) AS snow_depth_in,
    CASE WHEN nullif(temp_avg_f, -99.90) BETWEEN -60 AND 120 THEN temp_avg_f END AS temp_avg_f,
    received_at
  FROM latest),
obs AS (
  SELECT station_id, date, swe_in, precip_in, snow_depth_in, temp_avg_f FROM cleaned
  WHERE station_id IN (SELECT station_id FROM snow_stations)
    AND coalesce(swe_in >= 0, true) AND coalesce(precip_in >= 0, true)
    AND coalesce(snow_depth_in >= 0, true)),
flow AS (
  SELECT site_no, site_name, date, discharge_cfs FROM (
    SELECT *, row_number() OVER (PARTITION BY site_no, date
      ORDER BY discharge_cfs DESC NULLS LAST, site_name) AS rn
    FROM (SELECT site_no, site_name, date, nullif(discharge_cfs, -999999) AS discharge_cfs
          FROM flow_readings WHERE date BETWEEN DATE '1980-10-01' AND DATE '2025-09-30')
    WHERE coalesce(discharge_cfs >= 0, true)) WHERE rn = 1),
oni_rows AS (
  SELECT DISTINCT TRY_CAST({_trim('yr')} AS INTEGER) AS year,
    CAST(list_position({_SEASONS}, seas) AS INTEGER) AS month,
    TRY_CAST({_trim('anom')} AS DECIMAL(5,2)) AS oni
  FROM oni_seasons),
oni AS (
  SELECT year, month, min(oni) AS oni FROM oni_rows
  WHERE year >= 1980 AND month IS NOT NULL AND oni IS NOT NULL
  GROUP BY year, month HAVING count(*) = 1),
pdo_cells AS (
  SELECT DISTINCT TRY_CAST({_trim('year')} AS INTEGER) AS year, c.month AS month,
    TRY_CAST({_trim('c.txt')} AS DECIMAL(5,2)) AS pdo
  FROM (SELECT year, unnest([{{'month': 1, 'txt': jan}}, {{'month': 2, 'txt': feb}}, {{'month': 3, 'txt': mar}}, {{'month': 4, 'txt': apr}}, {{'month': 5, 'txt': may}}, {{'month': 6, 'txt': jun}}, {{'month': 7, 'txt': jul}}, {{'month': 8, 'txt': aug}}, {{'month': 9, 'txt': sep}}, {{'month': 10, 'txt': oct}}, {{'month': 11, 'txt': nov}}, {{'month': 12, 'txt': dec}}]) AS c FROM pdo_wide)),
pdo_long AS (
  SELECT year, month, min(pdo) AS pdo FROM pdo_cells
  WHERE year >= 1980 AND pdo IS NOT NULL AND pdo <> 99.99
  GROUP BY year, month HAVING count(*) = 1),
indices AS (
  SELECT coalesce(o.year, p.year) AS year, coalesce(o.month, p.month) AS month, o.oni, p.pdo
  FROM oni o FULL OUTER JOIN pdo_long p ON o.year = p.year AND o.month = p.month),
april1 AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS yr, swe_in FROM obs
  WHERE month(date) = 4 AND day(date) = 1 AND swe_in IS NOT NULL),
network_april1 AS (
  SELECT yr AS year, count(swe_in) AS n_stations, {rounded_mean('swe_in')} AS mean_swe
  FROM april1 GROUP BY yr),
winter AS (
  SELECT year, count(oni) AS n_months, {rounded_mean('oni')} AS avg_oni FROM oni
  WHERE month IN (1, 2) AND oni IS NOT NULL GROUP BY year),
phases AS (
  SELECT year, n_months, avg_oni,
    CASE WHEN avg_oni >= 0.5 THEN 'El Nino' WHEN avg_oni <= -0.5 THEN 'La Nina'
         ELSE 'Neutral' END AS phase
  FROM winter),
daily AS (
  SELECT date, CAST(year(date) AS INTEGER) AS yr, CAST(sum(swe_in) AS DECIMAL(15,2)) AS total_swe,
    count(swe_in) AS n_stations
  FROM obs WHERE swe_in IS NOT NULL GROUP BY date),
snow_peak AS (
  SELECT yr, date AS peak_swe_date, total_swe, n_stations FROM (
    SELECT *, row_number() OVER (PARTITION BY yr ORDER BY total_swe DESC, date) AS rn
    FROM daily) WHERE rn = 1),
gauge_peak AS (
  SELECT p.site_no, p.yr, p.site_name, p.date AS peak_date, p.discharge_cfs AS peak_discharge_cfs,
    c.n_values
  FROM (SELECT *, CAST(year(date) AS INTEGER) AS yr, row_number() OVER (
          PARTITION BY site_no, year(date) ORDER BY discharge_cfs DESC, date) AS rn
        FROM flow WHERE discharge_cfs IS NOT NULL) p
  JOIN (SELECT site_no, CAST(year(date) AS INTEGER) AS yr, count(discharge_cfs) AS n_values
        FROM flow WHERE discharge_cfs IS NOT NULL GROUP BY 1, 2) c
    ON p.site_no = c.site_no AND p.yr = c.yr
  WHERE p.rn = 1),
summer_by_name AS (
  SELECT site_name, CAST(year(date) AS INTEGER) AS year, avg(discharge_cfs) AS discharge_cfs
  FROM flow WHERE month(date) BETWEEN 6 AND 8 GROUP BY 1, 2),
april1_all AS (
  SELECT CAST(year(date) AS INTEGER) AS year, avg(swe_in) AS swe_in FROM obs
  WHERE month(date) = 4 AND day(date) = 1 GROUP BY 1),
station_peak AS (
  SELECT p.station_id, p.yr, p.swe_in AS peak_swe, p.date AS peak_date, c.n_values
  FROM (SELECT *, CAST(year(date) AS INTEGER) AS yr, row_number() OVER (
          PARTITION BY station_id, year(date) ORDER BY swe_in DESC, date) AS rn
        FROM obs WHERE swe_in IS NOT NULL) p
  JOIN (SELECT station_id, CAST(year(date) AS INTEGER) AS yr, count(swe_in) AS n_values
        FROM obs WHERE swe_in IS NOT NULL GROUP BY 1, 2) c
    ON p.station_id = c.station_id AND p.yr = c.yr
  WHERE p.rn = 1)
"""


def _trend(partition: str) -> str:
    over = f" OVER (PARTITION BY {partition} ORDER BY yr ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)" \
        if partition else " OVER (ORDER BY yr ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    lag_over = f" OVER (PARTITION BY {partition} ORDER BY yr)" if partition else " OVER (ORDER BY yr)"
    return (f"{rounded_mean('mean_swe', over)} AS rolling_10yr_avg, "
            f"CAST(mean_swe - lag(mean_swe){lag_over} AS DECIMAL(10,2)) AS yoy_change")


STATION_TREND_SQL = BASE + f"""
, yearly AS (SELECT station_id, yr, {rounded_mean('swe_in')} AS mean_swe FROM april1
             GROUP BY station_id, yr)
SELECT y.station_id, d.station_name, y.yr, y.mean_swe, {_trend('y.station_id')}
FROM yearly y JOIN dim d ON d.station_id = y.station_id
ORDER BY d.station_name, y.yr, y.station_id
"""

APRIL1_NETWORK_MEAN_SQL = BASE + "SELECT year, n_stations, mean_swe FROM network_april1"

NETWORK_TREND_SQL = BASE + f"""
, yearly AS (SELECT year AS yr, mean_swe FROM network_april1)
SELECT yr, mean_swe, {_trend('')} FROM yearly ORDER BY yr
"""

BASIN_TREND_SQL = BASE + f"""
, yearly AS (
  SELECT d.huc, a.yr, count(a.swe_in) AS n_stations, {rounded_mean('a.swe_in')} AS mean_swe
  FROM april1 a JOIN dim d ON d.station_id = a.station_id WHERE d.huc IS NOT NULL
  GROUP BY d.huc, a.yr)
SELECT huc, yr, n_stations, mean_swe, {_trend('huc')} FROM yearly
"""

WINTER_ONI_PHASE_SQL = BASE + "SELECT year, n_months, avg_oni, phase FROM phases"


def _phase_summary(keys: str, value: str) -> str:
    return (f"count({value}) AS num_years, {rounded_mean(value)} AS avg_swe, "
            f"CAST(min({value}) AS DECIMAL(10,2)) AS min_swe, "
            f"CAST(max({value}) AS DECIMAL(10,2)) AS max_swe, "
            f"round(stddev_samp(CAST({value} AS DOUBLE)), 2) AS stddev_swe")


ENSO_PHASE_SUMMARY_SQL = BASE + f"""
SELECT p.phase, {_phase_summary('p.phase', 'a.mean_swe')}
FROM network_april1 a JOIN phases p ON p.year = a.year
GROUP BY p.phase ORDER BY avg_swe DESC, p.phase
"""

BASIN_PHASE_SUMMARY_SQL = BASE + f"""
, yearly AS (
  SELECT d.huc, a.yr AS year, {rounded_mean('a.swe_in')} AS mean_swe
  FROM april1 a JOIN dim d ON d.station_id = a.station_id WHERE d.huc IS NOT NULL
  GROUP BY d.huc, a.yr)
SELECT y.huc, p.phase, {_phase_summary('', 'y.mean_swe')}
FROM yearly y JOIN phases p ON p.year = y.year GROUP BY y.huc, p.phase
"""

STATION_PHASE_SUMMARY_SQL = BASE + f"""
SELECT a.station_id, p.phase, {_phase_summary('', 'a.swe_in')}
FROM april1 a JOIN phases p ON p.year = a.yr GROUP BY a.station_id, p.phase
"""

ANNUAL_PHASE_SERIES_SQL = BASE + """
, w AS (SELECT year, avg(oni) AS avg_oni FROM oni WHERE month IN (1, 2) GROUP BY year)
SELECT a.year, a.swe_in, CAST(w.avg_oni AS DOUBLE) AS avg_oni,
  CASE WHEN w.avg_oni > -99 AND w.avg_oni <= -0.5 THEN 'La Niña'
       WHEN w.avg_oni > -0.5 AND w.avg_oni <= 0.5 THEN 'Neutral'
       WHEN w.avg_oni > 0.5 AND w.avg_oni <= 99 THEN 'El Niño' END AS phase
FROM april1_all a LEFT JOIN w ON w.year = a.year
"""

NETWORK_DAILY_SWE_TOTAL_SQL = BASE + "SELECT date, yr, total_swe, n_stations FROM daily"

NETWORK_PEAK_SWE_DAY_SQL = BASE + """
SELECT yr, peak_swe_date, total_swe AS peak_total_swe, n_stations FROM snow_peak
"""

STATION_ANNUAL_PEAK_SQL = BASE + "SELECT station_id, yr, peak_swe, peak_date, n_values FROM station_peak"

STATION_DECADE_MEAN_PEAK_SQL = BASE + """
SELECT station_id, CAST(CAST(floor(yr / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade,
  count(peak_swe) AS n_years, avg(peak_swe) AS mean_peak_swe
FROM station_peak GROUP BY 1, 2
"""

BASIN_DECADE_MATRIX_SQL = BASE + """
, named AS (
  SELECT o.date, o.swe_in, regexp_extract(d.station_name, '^\\s*(\\S+)', 1) AS basin
  FROM obs o JOIN dim d ON d.station_id = o.station_id WHERE o.swe_in IS NOT NULL),
yearly AS (SELECT basin, year(date) AS year, max(swe_in) AS peak FROM named
           WHERE basin <> '' GROUP BY 1, 2),
dec AS (SELECT basin, CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade,
        avg(peak) AS mean_peak FROM yearly GROUP BY 1, 2)
SELECT basin,
  max(CASE WHEN decade = '1970s' THEN mean_peak END) AS "1970s",
  max(CASE WHEN decade = '1980s' THEN mean_peak END) AS "1980s",
  max(CASE WHEN decade = '1990s' THEN mean_peak END) AS "1990s",
  max(CASE WHEN decade = '2000s' THEN mean_peak END) AS "2000s",
  max(CASE WHEN decade = '2010s' THEN mean_peak END) AS "2010s",
  max(CASE WHEN decade = '2020s' THEN mean_peak END) AS "2020s"
FROM dec GROUP BY basin
"""

GAUGE_ANNUAL_PEAK_SQL = BASE + """
SELECT site_no, yr, site_name, peak_date, peak_discharge_cfs, n_values FROM gauge_peak
"""

GAUGE_SUMMER_MEAN_SQL = BASE + """
SELECT site_no, CAST(year(date) AS INTEGER) AS year, count(discharge_cfs) AS n_values,
  avg(discharge_cfs) AS mean_discharge_cfs
FROM flow WHERE month(date) BETWEEN 6 AND 8 GROUP BY 1, 2
"""

SUMMER_FLOW_VOLUME_SQL = BASE + """
SELECT site_no, CAST(year(date) AS INTEGER) AS year, count(discharge_cfs) AS n_days,
  CAST(sum(discharge_cfs) * 86400 / 43560 AS DOUBLE) AS acre_ft
FROM flow WHERE month(date) BETWEEN 6 AND 8 GROUP BY 1, 2
"""

GAUGE_YEAR_COVERAGE_SQL = BASE + """
SELECT site_no, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
  count(discharge_cfs) AS n_values, min(date) AS first_date, max(date) AS last_date
FROM flow GROUP BY 1, 2
"""

SNOW_FLOW_PEAK_LAG_SQL = BASE + """
SELECT g.site_no, g.site_name, g.yr, s.peak_swe_date, g.peak_date AS peak_flow_date,
  CAST(g.peak_date - s.peak_swe_date AS INTEGER) AS lag_days,
  CAST(round(s.total_swe, 1) AS DECIMAL(18,1)) AS peak_total_swe,
  CAST(round(g.peak_discharge_cfs, 1) AS DECIMAL(19,1)) AS peak_discharge_cfs
FROM gauge_peak g JOIN snow_peak s ON s.yr = g.yr
ORDER BY g.site_no, g.yr
"""

SNOW_VS_SUMMER_FLOW_SQL = BASE + """
SELECT f.site_name, f.year, f.discharge_cfs, a.swe_in
FROM summer_by_name f JOIN april1_all a ON a.year = f.year
"""

SNOW_RUNOFF_FIT_SQL = BASE + """
, pairs AS (
  SELECT f.site_name, CAST(f.discharge_cfs AS DOUBLE) AS y, CAST(a.swe_in AS DOUBLE) AS x
  FROM summer_by_name f JOIN april1_all a ON a.year = f.year
  WHERE f.discharge_cfs IS NOT NULL AND a.swe_in IS NOT NULL)
SELECT site_name, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
       THEN power(covar_pop(x, y), 2) / (var_pop(x) * var_pop(y)) END AS r2
FROM pairs GROUP BY site_name
"""

OBSERVATIONS_WITH_INDICES_SQL = BASE + """
SELECT o.station_id, o.date, o.swe_in, o.precip_in, o.snow_depth_in, o.temp_avg_f, i.oni, i.pdo
FROM obs o LEFT JOIN indices i ON i.year = year(o.date) AND i.month = month(o.date)
"""

CURATE_OBSERVATIONS_SQL = BASE + "SELECT * FROM obs"

CURATE_STREAMFLOW_SQL = BASE + "SELECT * FROM flow"

ONI_NORMALIZE_SQL = BASE + "SELECT year, month, oni FROM oni"

PDO_NORMALIZE_SQL = BASE + "SELECT year, month, pdo FROM pdo_long"

CLIMATE_INDICES_MONTHLY_SQL = BASE + "SELECT year, month, oni, pdo FROM indices"

READINGS_DEDUPE_LATEST_SQL = BASE + """
SELECT reading_seq, station_id, station_name, date, swe_in, precip_in, snow_depth_in, temp_avg_f,
  received_at FROM latest
"""

STATION_CATALOG_EXTRACT_SQL = """
SELECT station_id, arg_min(station_name, reading_seq) AS station_name
FROM snow_readings GROUP BY station_id
"""

OBSERVATION_RANGE_VIOLATIONS_SQL = """
WITH v AS (
  SELECT reading_seq, station_id, date, nullif(swe_in, -99.90) AS s, nullif(precip_in, -99.90) AS p,
    nullif(snow_depth_in, -99.90) AS d, nullif(temp_avg_f, -99.90) AS t FROM snow_readings),
r AS (
  SELECT reading_seq, station_id, date, list_filter([
    CASE WHEN s < 0 THEN 'swe_negative' END,
    CASE WHEN p < 0 THEN 'precip_negative' END,
    CASE WHEN d < 0 THEN 'depth_negative' END,
    CASE WHEN t < -60 OR t > 120 THEN 'temp_out_of_range' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM v)
SELECT * FROM r WHERE len(failed_rules) > 0
"""

OBSERVATION_KEY_DUPLICATES_SQL = """
SELECT station_id, date, count(*) AS n,
  count(DISTINCT (coalesce(CAST(swe_in AS VARCHAR), '~'), coalesce(CAST(precip_in AS VARCHAR), '~'),
                  coalesce(CAST(snow_depth_in AS VARCHAR), '~'),
                  coalesce(CAST(temp_avg_f AS VARCHAR), '~'))) AS n_versions,
  CAST(min(received_at) AS TIMESTAMP) AS first_received,
  CAST(max(received_at) AS TIMESTAMP) AS last_received
FROM snow_readings GROUP BY station_id, date HAVING count(*) > 1
"""

OBSERVATION_ORPHAN_STATIONS_SQL = """
SELECT station_id, count(*) AS n_readings, min(date) AS first_date, max(date) AS last_date,
  arg_min(station_name, reading_seq) AS any_name
FROM snow_readings WHERE station_id NOT IN (SELECT station_id FROM snow_stations)
GROUP BY station_id
"""

STREAMFLOW_KEY_DUPLICATES_SQL = """
SELECT site_no, date, count(*) AS n,
  count(DISTINCT (coalesce(site_name, '~'), coalesce(CAST(discharge_cfs AS VARCHAR), '~'))) AS n_versions
FROM flow_readings GROUP BY site_no, date HAVING count(*) > 1
"""

STATION_NAME_CONFLICTS_SQL = BASE + """
, names AS (SELECT station_id, list_sort(list(DISTINCT station_name)) AS names
            FROM snow_readings GROUP BY station_id)
SELECT n.station_id, CAST(len(n.names) AS BIGINT) AS n_names, n.names, d.station_name AS catalog_name
FROM names n LEFT JOIN dim d ON d.station_id = n.station_id WHERE len(n.names) > 1
"""

STATION_YEAR_COVERAGE_SQL = BASE + """
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days, count(swe_in) AS n_swe,
  CASE WHEN (year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0
       THEN 366 ELSE 365 END AS days_in_year,
  bool_or(month(date) = 4 AND day(date) = 1 AND swe_in IS NOT NULL) AS has_april1
FROM obs GROUP BY 1, 2, 5
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT station_id, received_at,
    CAST(floor((epoch(received_at) - epoch(CAST(date AS TIMESTAMP))) / 86400) AS BIGINT) AS delay
  FROM snow_readings)
SELECT station_id, count(*) AS n, count(*) FILTER (WHERE received_at IS NULL) AS n_no_arrival,
  count(*) FILTER (WHERE delay > 30) AS n_late, max(delay) AS max_delay_days
FROM d GROUP BY station_id
"""

ELEVATION_BAND_OUTLIERS_SQL = BASE + """
, rows AS (
  SELECT o.station_id, o.date, CAST(floor(d.elevation_ft / 1000) * 1000 AS INTEGER) AS band,
    CAST(month(o.date) AS INTEGER) AS month, o.swe_in
  FROM obs o JOIN dim d ON d.station_id = o.station_id
  WHERE d.elevation_ft IS NOT NULL AND o.swe_in IS NOT NULL),
stats AS (SELECT band, month, avg(swe_in) AS band_mean, stddev_samp(CAST(swe_in AS DOUBLE)) AS band_sd
          FROM rows GROUP BY band, month)
SELECT r.station_id, r.date, r.band, r.month, r.swe_in, CAST(s.band_mean AS DOUBLE) AS band_mean,
  s.band_sd, (CAST(r.swe_in AS DOUBLE) - s.band_mean) / s.band_sd AS z_score
FROM rows r JOIN stats s ON s.band = r.band AND s.month = r.month
WHERE s.band_sd IS NOT NULL AND s.band_sd <> 0
  AND abs(CAST(r.swe_in AS DOUBLE) - s.band_mean) > 3 * s.band_sd
"""

GAUGE_DOCUMENT_INGEST_SQL = """
WITH j AS (
  SELECT doc_id, site_no, site_name,
    json_extract(TRY_CAST(body AS JSON), '$.value.timeSeries[0].values[0].value') AS arr
  FROM gauge_documents WHERE body IS NOT NULL),
e AS (
  SELECT doc_id, site_no, site_name, unnest(CAST(arr AS JSON[])) AS r,
    generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS position
  FROM j WHERE arr IS NOT NULL AND json_type(arr) = 'ARRAY'),
f AS (
  SELECT doc_id, position, site_no, site_name,
    substr(json_extract_string(r, '$.dateTime'), 1, 10) AS d,
    json_extract_string(r, '$.value') AS v
  FROM e)
SELECT doc_id, CAST(position AS INTEGER) AS position, site_no, site_name,
  CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d AS DATE) END AS date,
  TRY_CAST(regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,4)) AS discharge_cfs
FROM f
"""


SOURCE_MANIFEST_SQL = """
SELECT 'report' AS kind, CAST(station_id AS VARCHAR) AS source_id, station_name AS name,
  replace('@REPORT@', '{id}', CAST(station_id AS VARCHAR)) AS url
FROM snow_stations
UNION ALL
SELECT 'gauge', site_no, min(site_name), replace('@GAUGE@', '{id}', site_no)
FROM flow_readings GROUP BY site_no
"""


def _source_manifest_sql() -> str:
    from firnline.plans.ingest import GAUGE_TEMPLATE, REPORT_TEMPLATE
    return SOURCE_MANIFEST_SQL.replace("@REPORT@", REPORT_TEMPLATE).replace("@GAUGE@", GAUGE_TEMPLATE)


SNOWPACK_DECLINE_SQL = BASE + """,
pairs AS (
  SELECT d.huc, a.station_id, (b.swe_in - a.swe_in)::DOUBLE / (b.yr - a.yr) AS slope
  FROM april1 a JOIN april1 b ON a.station_id = b.station_id AND a.yr < b.yr
  LEFT JOIN dim d ON d.station_id = a.station_id),
counted AS (SELECT * FROM pairs WHERE huc IS NOT NULL UNION ALL SELECT NULL, station_id, slope FROM pairs)
SELECT huc, count(DISTINCT station_id) AS n_stations, count(*) AS n_pairs, 10 * median(slope) AS in_per_decade,
  sum(sign(slope)) / count(*) AS tau
FROM counted GROUP BY huc
"""

STATION_SNOW_SEASON_SQL = BASE + """,
days AS (
  SELECT station_id, date, swe_in, CAST(year(date) + (month(date) >= 10)::INTEGER AS INTEGER) AS water_year
  FROM obs WHERE swe_in IS NOT NULL),
tops AS (SELECT station_id, water_year, max(swe_in) AS peak_swe FROM days GROUP BY ALL HAVING max(swe_in) > 0),
peaks AS (
  SELECT t.*, min(d.date) AS peak_date FROM tops t JOIN days d USING (station_id, water_year)
  WHERE d.swe_in = t.peak_swe GROUP BY ALL),
bare AS (
  SELECT p.station_id, p.water_year, max(d.date) FILTER (d.date < p.peak_date) AS last_before,
    min(d.date) FILTER (d.date > p.peak_date) AS melt_out_date
  FROM peaks p LEFT JOIN days d ON d.station_id = p.station_id AND d.water_year = p.water_year AND d.swe_in = 0
  GROUP BY ALL)
SELECT p.station_id, p.water_year,
  (SELECT min(d.date) FROM days d WHERE d.station_id = p.station_id AND d.water_year = p.water_year
    AND d.date > coalesce(b.last_before, DATE '0001-01-01')) AS onset_date,
  p.peak_date, p.peak_swe, b.melt_out_date, CAST(b.melt_out_date - p.peak_date AS INTEGER) AS melt_days
FROM peaks p JOIN bare b USING (station_id, water_year)
"""

BASIN_PERCENT_OF_NORMAL_SQL = BASE + """,
rows AS (
  SELECT o.station_id, d.huc, o.date, o.swe_in FROM obs o JOIN dim d USING (station_id)
  WHERE o.swe_in IS NOT NULL AND d.huc IS NOT NULL),
normals AS (
  SELECT station_id, month(date) AS m, day(date) AS d, median(swe_in::DOUBLE) AS normal FROM rows GROUP BY ALL),
sums AS (
  SELECT r.huc, r.date, count(*) AS n_stations, CAST(sum(r.swe_in) AS DECIMAL(18,2)) AS swe_total_in,
    sum(n.normal) AS normal_total_in
  FROM rows r JOIN normals n ON n.station_id = r.station_id AND n.m = month(r.date) AND n.d = day(r.date)
  GROUP BY r.huc, r.date)
SELECT *, CASE WHEN normal_total_in <> 0 THEN 100 * swe_total_in::DOUBLE / normal_total_in END AS pct_of_normal
FROM sums
"""

STREAMFLOW_REVISION_SQL = BASE + """,
fetched AS (
  SELECT site_no, site_name, date, discharge_cfs FROM (
    SELECT *, row_number() OVER (PARTITION BY site_no, date ORDER BY discharge_cfs DESC NULLS LAST, site_name) AS rn
    FROM (SELECT site_no, site_name, date, nullif(discharge_cfs, -999999) AS discharge_cfs
          FROM flow_backfill WHERE date BETWEEN DATE '1980-10-01' AND DATE '2025-09-30')
    WHERE coalesce(discharge_cfs >= 0, true)) WHERE rn = 1)
SELECT site_no, CASE WHEN f.discharge_cfs IS NULL THEN coalesce(o.site_name, f.site_name) ELSE f.site_name END AS site_name,
  date, coalesce(f.discharge_cfs, o.discharge_cfs) AS discharge_cfs, o.discharge_cfs AS previous_cfs
FROM flow o FULL JOIN fetched f USING (site_no, date)
"""

# Every arrival looks up the reading that was the latest at that moment; equal neighbours are then joined.
OBSERVATION_VERSIONS_SQL = """
WITH moments AS (
  SELECT station_id, date, received_at, arg_max(struct_pack(s := swe_in, p := precip_in, d := snow_depth_in, t := temp_avg_f),
    reading_seq) AS m FROM snow_readings GROUP BY ALL),
cleaned AS (
  SELECT station_id, date, received_at, nullif(m.s, -99.90) AS swe_in, nullif(m.p, -99.90) AS precip_in,
    nullif(m.d, -99.90) AS snow_depth_in, CASE WHEN m.t BETWEEN -60 AND 120 THEN m.t END AS temp_avg_f
  FROM moments),
states AS (
  SELECT *, CASE WHEN station_id IN (SELECT station_id FROM snow_stations) AND coalesce(swe_in >= 0, true)
      AND coalesce(precip_in >= 0, true) AND coalesce(snow_depth_in >= 0, true)
    THEN concat_ws('|', coalesce(swe_in::VARCHAR, '-'), coalesce(precip_in::VARCHAR, '-'),
      coalesce(snow_depth_in::VARCHAR, '-'), coalesce(temp_avg_f::VARCHAR, '-')) ELSE '' END AS state
  FROM cleaned),
changes AS (
  SELECT * FROM states QUALIFY state <> coalesce(lag(state) OVER (
    PARTITION BY station_id, date ORDER BY received_at NULLS FIRST), ''))
SELECT station_id, date, valid_from, valid_to, swe_in, precip_in, snow_depth_in, temp_avg_f FROM (
  SELECT *, received_at AS valid_from,
    lead(received_at) OVER (PARTITION BY station_id, date ORDER BY received_at NULLS FIRST) AS valid_to
  FROM changes) WHERE state <> ''
"""

RUNOFF_PREDICTOR_STATIONS_SQL = BASE + """,
summers AS (
  SELECT site_no, year(date) AS yr, avg(discharge_cfs::DOUBLE) AS cfs FROM flow
  WHERE month(date) BETWEEN 6 AND 8 AND discharge_cfs IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT site_no, station_id, count(*) AS n_years, corr(swe_in::DOUBLE, cfs) AS corr
  FROM summers JOIN april1 USING (yr) GROUP BY ALL
  HAVING count(*) >= 10 AND min(swe_in) < max(swe_in) AND min(cfs) < max(cfs))
SELECT site_no, position, station_id, n_years, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY round(corr, 10) DESC, station_id) AS position FROM pairs)
WHERE position <= 10
"""

REFERENCE_SQL = {
    "station_trend": STATION_TREND_SQL,
    "april1_network_mean": APRIL1_NETWORK_MEAN_SQL,
    "network_trend": NETWORK_TREND_SQL,
    "basin_trend": BASIN_TREND_SQL,
    "winter_oni_phase": WINTER_ONI_PHASE_SQL,
    "enso_phase_summary": ENSO_PHASE_SUMMARY_SQL,
    "basin_phase_summary": BASIN_PHASE_SUMMARY_SQL,
    "station_phase_summary": STATION_PHASE_SUMMARY_SQL,
    "annual_phase_series": ANNUAL_PHASE_SERIES_SQL,
    "network_daily_swe_total": NETWORK_DAILY_SWE_TOTAL_SQL,
    "network_peak_swe_day": NETWORK_PEAK_SWE_DAY_SQL,
    "station_annual_peak": STATION_ANNUAL_PEAK_SQL,
    "station_decade_mean_peak": STATION_DECADE_MEAN_PEAK_SQL,
    "basin_decade_matrix": BASIN_DECADE_MATRIX_SQL,
    "snowpack_decline": SNOWPACK_DECLINE_SQL,
    "station_snow_season": STATION_SNOW_SEASON_SQL,
    "basin_percent_of_normal": BASIN_PERCENT_OF_NORMAL_SQL,
    "observation_versions": OBSERVATION_VERSIONS_SQL,
    "runoff_predictor_stations": RUNOFF_PREDICTOR_STATIONS_SQL,
    "streamflow_revision": STREAMFLOW_REVISION_SQL,
    "gauge_annual_peak": GAUGE_ANNUAL_PEAK_SQL,
    "gauge_summer_mean": GAUGE_SUMMER_MEAN_SQL,
    "summer_flow_volume": SUMMER_FLOW_VOLUME_SQL,
    "gauge_year_coverage": GAUGE_YEAR_COVERAGE_SQL,
    "snow_flow_peak_lag": SNOW_FLOW_PEAK_LAG_SQL,
    "snow_vs_summer_flow": SNOW_VS_SUMMER_FLOW_SQL,
    "snow_runoff_fit": SNOW_RUNOFF_FIT_SQL,
    "observations_with_indices": OBSERVATIONS_WITH_INDICES_SQL,
    "curate_observations": CURATE_OBSERVATIONS_SQL,
    "curate_streamflow": CURATE_STREAMFLOW_SQL,
    "oni_normalize": ONI_NORMALIZE_SQL,
    "pdo_normalize": PDO_NORMALIZE_SQL,
    "climate_indices_monthly": CLIMATE_INDICES_MONTHLY_SQL,
    "readings_dedupe_latest": READINGS_DEDUPE_LATEST_SQL,
    "station_catalog_extract": STATION_CATALOG_EXTRACT_SQL,
    "observation_range_violations": OBSERVATION_RANGE_VIOLATIONS_SQL,
    "observation_key_duplicates": OBSERVATION_KEY_DUPLICATES_SQL,
    "observation_orphan_stations": OBSERVATION_ORPHAN_STATIONS_SQL,
    "streamflow_key_duplicates": STREAMFLOW_KEY_DUPLICATES_SQL,
    "station_name_conflicts": STATION_NAME_CONFLICTS_SQL,
    "station_year_coverage": STATION_YEAR_COVERAGE_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "elevation_band_outliers": ELEVATION_BAND_OUTLIERS_SQL,
    "gauge_document_ingest": GAUGE_DOCUMENT_INGEST_SQL,
    "source_manifest": _source_manifest_sql(),
    # Jobs that write and read back, or run as streams, state the same result
    # as the batch job they maintain.
    "readings_upsert": CURATE_OBSERVATIONS_SQL,
    "readings_stream_ingest": CURATE_OBSERVATIONS_SQL,
    "network_daily_total_stream": NETWORK_DAILY_SWE_TOTAL_SQL,
    "gauge_peak_stream": GAUGE_ANNUAL_PEAK_SQL,
    "station_catalog_stream": STATION_CATALOG_EXTRACT_SQL,
    "gauge_document_stream_ingest": GAUGE_DOCUMENT_INGEST_SQL,
}
