"""Reference SQL (DuckDB dialect) for checking the jobs on small data.

The building blocks in ``sql/`` state each shared table by brute force (every
airport against every station, every flight against every same-day report);
the constants below state each job's result on top of them. The raw tables are
expected as views under their own names. These are checks of the Spark jobs,
which compute the same results without the pair enumerations.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Shared blocks in dependency order.
BLOCKS = ["clean_weather", "leg_sequence", "clean_flights", "matched_airports", "station_map",
          "registrations", "aircraft_ages", "flight_star_join", "weather_pairs", "analysis"]

FLIGHT_KEY = "tail_num, crs_dep_datetime, crs_arr_datetime, origin, dest"


def _block(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as f:
        lines = [ln for ln in f.read().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def with_blocks(final: str) -> str:
    """``final`` preceded by every shared block as a common table expression."""
    ctes = ",\n".join(f"{b} AS (\n{_block(b)}\n)" for b in BLOCKS)
    return f"WITH {ctes}\n{final}"


def _share(key: str) -> str:
    return (f"SELECT {key}, 100.0 * count_if(dep_del15 = 0) / count(*) AS pct0, "
            f"100.0 * count_if(dep_del15 = 1) / count(*) AS pct1 FROM analysis WHERE {key} IS NOT NULL GROUP BY {key}")


CLEAN_WEATHER_SQL = "SELECT * FROM clean_weather"
CLEAN_FLIGHTS_SQL = "SELECT * FROM clean_flights"
MATCH_AIRPORT_STATIONS_SQL = "SELECT * FROM station_map"
EXTRACT_REGISTRATIONS_SQL = "SELECT * FROM registrations"
BUILD_AIRCRAFT_AGES_SQL = "SELECT * FROM aircraft_ages"
FLIGHT_STAR_JOIN_SQL = "SELECT * FROM flight_star_join"
BUILD_ANALYSIS_TABLE_SQL = "SELECT * FROM analysis"

REGISTRY_LOOKUP_LIST_SQL = """
SELECT DISTINCT CASE WHEN starts_with(TAIL_NUM, 'N') THEN TAIL_NUM ELSE 'N' || TAIL_NUM END AS tail_num,
    substr(CASE WHEN starts_with(TAIL_NUM, 'N') THEN TAIL_NUM ELSE 'N' || TAIL_NUM END, 2) AS lookup_key,
    'https://registry.example.org/aircraft/inquiry/result?nNumberTxt='
        || substr(CASE WHEN starts_with(TAIL_NUM, 'N') THEN TAIL_NUM ELSE 'N' || TAIL_NUM END, 2) AS url
FROM leg_sequence"""

PAGE_FAILURE_REPORT_SQL = """
, lookups AS (""" + REGISTRY_LOOKUP_LIST_SQL + """
), per_url AS (
    SELECT p.url, count(*) AS attempts, max(CASE WHEN status = 200 AND html IS NOT NULL THEN 1 ELSE 0 END) AS ok,
        arg_max(status, (fetched_at, status)) AS last_status, max(fetched_at) AS last_fetched_at
    FROM registry_pages p JOIN lookups l ON p.url = l.url GROUP BY p.url
)
SELECT l.url, l.tail_num,
    CASE WHEN COALESCE(attempts, 0) = 0 THEN 'not fetched' ELSE 'http ' || CAST(last_status AS VARCHAR) END AS reason,
    CAST(COALESCE(attempts, 0) AS BIGINT) AS attempts, last_fetched_at
FROM lookups l LEFT JOIN per_url p ON l.url = p.url WHERE COALESCE(ok, 0) = 0"""

REGISTRATION_VALUE_REJECTS_SQL = """
SELECT tail_num, 'man_yr' AS field, man_yr AS raw_value FROM registrations
WHERE man_yr IS NOT NULL AND man_yr <> '' AND NOT regexp_full_match(man_yr, '(19|20)[0-9]{2}')
UNION ALL
SELECT tail_num, 'dreg_man_yr', dreg_man_yr FROM registrations
WHERE dreg_man_yr IS NOT NULL AND dreg_man_yr <> '' AND NOT regexp_full_match(dreg_man_yr, '(19|20)[0-9]{2}')
UNION ALL
SELECT tail_num, 'cncl_date', cncl_date FROM registrations
WHERE cncl_date IS NOT NULL AND cncl_date <> '' AND NOT (
    regexp_full_match(cncl_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/(19|20)[0-9]{2}')
    AND try_strptime(cncl_date, '%m/%d/%Y') IS NOT NULL)"""

WEATHER_VALUE_REJECTS_SQL = """
SELECT 'HourlyWindSpeed' AS field, HourlyWindSpeed AS raw_value, count(*) AS rows FROM weather_reports
WHERE HourlyWindSpeed IS NOT NULL AND NOT regexp_full_match(HourlyWindSpeed, '[0-9]{1,2}') GROUP BY 2
UNION ALL
SELECT 'HourlyWindGustSpeed', HourlyWindGustSpeed, count(*) FROM weather_reports
WHERE HourlyWindGustSpeed IS NOT NULL AND NOT regexp_full_match(HourlyWindGustSpeed, '[0-9]{1,2}') GROUP BY 2
UNION ALL
SELECT 'HourlyVisibility', HourlyVisibility, count(*) FROM weather_reports
WHERE HourlyVisibility IS NOT NULL AND NOT regexp_full_match(HourlyVisibility, '([0-9]|10)(\\.[0-9]+)?') GROUP BY 2"""

FOREIGN_KEY_AUDIT_SQL = """
SELECT 'origin_fk' AS "constraint", origin AS value, count(*) AS rows FROM clean_flights
WHERE origin IS NOT NULL AND origin NOT IN (SELECT iata_code FROM station_map WHERE iata_code IS NOT NULL) GROUP BY origin
UNION ALL
SELECT 'dest_fk', dest, count(*) FROM clean_flights
WHERE dest IS NOT NULL AND dest NOT IN (SELECT iata_code FROM station_map WHERE iata_code IS NOT NULL) GROUP BY dest
UNION ALL
SELECT 'tail_num_fk', tail_num, count(*) FROM clean_flights
WHERE tail_num IS NOT NULL AND tail_num NOT IN (SELECT tail_num FROM aircraft_ages WHERE tail_num IS NOT NULL) GROUP BY tail_num"""

SAME_DAY_WEATHER_PAIRS_SQL = f"SELECT {FLIGHT_KEY}, report_datetime, dep_w_diff FROM weather_pairs"

MIN_WEATHER_GAP_SQL = f"SELECT {FLIGHT_KEY}, min(dep_w_diff) AS dep_w_diff FROM weather_pairs GROUP BY ALL"

NEAREST_WEATHER_JOIN_TIES_SQL = f"""
, ties AS (SELECT *, min(dep_w_diff) OVER (PARTITION BY {FLIGHT_KEY}) AS m FROM weather_pairs)
SELECT crs_dep_datetime, crs_dep_date, crs_dep_time, dep_hour AS crs_dep_hour, crs_arr_datetime, crs_arr_date,
    crs_arr_time, mkt_carrier, mkt_carrier_airline_id, mkt_carrier_fl_num, tail_num, origin_airport_id, origin,
    origin_city_market_id, origin_city_name, origin_state_nm, dest_airport_id, dest, dest_city_market_id,
    dest_city_name, dest_state_nm, dep_slot_controlled, arr_slot_controlled, dep_del15, prev_fl_del, aircraft_age,
    dep_station, arr_station, report_datetime AS dep_report_datetime, report_date AS dep_report_date,
    report_time AS dep_report_time, wind_speed AS dep_wind_speed, wind_gust_speed AS dep_wind_gust_speed,
    visibility AS dep_visibility, fog AS dep_fog, thunderstorm AS dep_thunderstorm, rain AS dep_rain, dep_w_diff
FROM ties WHERE dep_w_diff = m"""

AIRCRAFT_LEG_SEQUENCE_SQL = """
SELECT TAIL_NUM AS tail_num, leg_seq, crs_dep_datetime, crs_arr_datetime, ORIGIN AS origin, DEST AS dest,
    utc_dep_datetime, utc_crs_dep_datetime, utc_crs_arr_datetime, arr_dep_diff, del15 AS dep_del15,
    CAST(prev_fl_del AS INTEGER) AS prev_fl_del, aircraft_swap
FROM leg_sequence"""

SWAP_RATE_BY_CARRIER_SQL = """
SELECT MKT_CARRIER AS mkt_carrier, count(*) AS legs, CAST(sum(aircraft_swap) AS BIGINT) AS swapped,
    sum(aircraft_swap) / count(*) AS swap_share
FROM leg_sequence GROUP BY 1"""

TAIL_PREFIX_CONFLICTS_SQL = """
SELECT CASE WHEN starts_with(TAIL_NUM, 'N') THEN TAIL_NUM ELSE 'N' || TAIL_NUM END AS tail_num,
    CAST(count_if(starts_with(TAIL_NUM, 'N')) AS BIGINT) AS rows_with_n,
    CAST(count_if(NOT starts_with(TAIL_NUM, 'N')) AS BIGINT) AS rows_without_n
FROM flight_legs WHERE TAIL_NUM IS NOT NULL GROUP BY 1
HAVING count_if(starts_with(TAIL_NUM, 'N')) > 0 AND count_if(NOT starts_with(TAIL_NUM, 'N')) > 0"""

ANALYSIS_ROW_FUNNEL_SQL = """
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, rows FROM (VALUES (1, 'raw_legs'), (2, 'complete_legs'), (3, 'zoned_legs'), (4, 'unswapped_legs'),
    (5, 'with_aircraft'), (6, 'verified_stations'), (7, 'matched_report'), (8, 'fresh_report')) s(stage_no, stage)
JOIN (
    SELECT 1 AS n, count(*) AS rows FROM flight_legs
    UNION ALL SELECT 2, count(*) FROM flight_legs WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 3, count(*) FROM leg_sequence
    UNION ALL SELECT 4, count(*) FROM clean_flights
    UNION ALL SELECT 5, count(*) FROM clean_flights f JOIN aircraft_ages a ON f.tail_num = a.tail_num
    UNION ALL SELECT 6, count(*) FROM flight_star_join
    UNION ALL SELECT 7, count(*) FROM analysis
    UNION ALL SELECT 8, count(*) FROM analysis WHERE dep_w_diff <= 30
) c ON s.stage_no = c.n"""

DELAY_SHARE_BY_THUNDERSTORM_SQL = _share("dep_thunderstorm")
DELAY_SHARE_BY_HOUR_SQL = _share("crs_dep_hour")
DELAY_SHARE_BY_PREVIOUS_DELAY_SQL = _share("prev_fl_del")
DELAY_SHARE_BY_CARRIER_SQL = (
    "SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY pct1 DESC, mkt_carrier) AS INTEGER) AS position FROM ("
    + _share("mkt_carrier") + ")")
DELAY_SHARE_BY_GUST_SQL = (
    _share("dep_wind_gust_speed") + " ORDER BY dep_wind_gust_speed LIMIT 40")

DELAY_CROSSTAB_BY_ROUTE_SQL = """
SELECT origin || '-' || dest AS route, CAST(count_if(dep_del15 = 0) AS BIGINT) AS n0,
    CAST(count_if(dep_del15 = 1) AS BIGINT) AS n1, count(*) AS total
FROM analysis GROUP BY 1"""


def _top(key: str, expr: str) -> str:
    return f"""
, counts AS (SELECT {expr} AS {key}, count(*) AS total, 100.0 * count_if(dep_del15 = 0) / count(*) AS pct0,
    100.0 * count_if(dep_del15 = 1) / count(*) AS pct1 FROM analysis GROUP BY 1 ORDER BY total DESC, {key} LIMIT 20)
SELECT {key}, total, pct0, pct1, CAST(ROW_NUMBER() OVER (ORDER BY pct1 DESC, {key}) AS INTEGER) AS position FROM counts"""


TOP_ROUTES_DELAY_SQL = _top("route", "origin || '-' || dest")
TOP_ORIGINS_DELAY_SQL = _top("origin", "origin")

MEAN_WEATHER_GAP_SQL = "SELECT count(*) AS flights, avg(dep_w_diff) AS mean_gap FROM analysis"
WEATHER_GAP_DISTRIBUTION_SQL = "SELECT dep_w_diff, count(*) AS flights FROM analysis WHERE dep_w_diff IS NOT NULL GROUP BY 1"
AIRCRAFT_AGE_DISTRIBUTION_SQL = "SELECT aircraft_age, count(*) AS flights FROM analysis WHERE aircraft_age IS NOT NULL GROUP BY 1"
AIRCRAFT_AGE_DELAY_SHARE_SQL = """
SELECT aircraft_age, count(*) AS flights, 100.0 * count_if(dep_del15 = 1) / count(*) AS pct1
FROM analysis WHERE aircraft_age IS NOT NULL GROUP BY 1"""
REPORT_FRESHNESS_COVERAGE_SQL = """
SELECT dep_station, count(*) AS flights, CAST(count_if(dep_w_diff <= 30) AS BIGINT) AS fresh,
    count_if(dep_w_diff <= 30) / count(*) AS fresh_share, avg(dep_w_diff) AS mean_gap
FROM analysis GROUP BY 1"""

BOX_STATISTICS_SQL = """
, vals AS (
    SELECT 'dep_wind_speed' AS "column", dep_del15, CAST(dep_wind_speed AS DOUBLE) AS v FROM analysis WHERE dep_wind_speed IS NOT NULL
    UNION ALL SELECT 'crs_dep_hour', dep_del15, CAST(crs_dep_hour AS DOUBLE) FROM analysis WHERE crs_dep_hour IS NOT NULL
    UNION ALL SELECT 'aircraft_age', dep_del15, aircraft_age FROM analysis WHERE aircraft_age IS NOT NULL
), q AS (
    SELECT "column", dep_del15, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY 1, 2
)
SELECT q."column", q.dep_del15, n, q1, median, q3,
    min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
    count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN vals USING ("column", dep_del15) GROUP BY ALL"""

_FRESH = "(SELECT * FROM analysis WHERE dep_w_diff <= 30)"

CLASS_BALANCE_SQL = f"""
SELECT dep_del15, count(*) AS rows, count(*) / sum(count(*)) OVER () AS fraction FROM {_FRESH} GROUP BY 1"""

MODEL_INPUT_TABLE_SQL = f"""
SELECT dep_del15, prev_fl_del, crs_dep_hour, dep_thunderstorm, arr_slot_controlled FROM {_FRESH}"""

BASELINE_CONFUSION_MATRIX_SQL = f"""
SELECT l AS label, p AS prediction, (SELECT count(*) FROM {_FRESH} WHERE dep_del15 = l AND prev_fl_del = p) AS rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(l, p)"""

_NUMERIC = ["crs_dep_hour", "mkt_carrier_airline_id", "mkt_carrier_fl_num", "origin_airport_id",
            "origin_city_market_id", "dest_airport_id", "dest_city_market_id", "dep_slot_controlled",
            "arr_slot_controlled", "dep_del15", "prev_fl_del", "aircraft_age", "dep_wind_speed",
            "dep_wind_gust_speed", "dep_visibility", "dep_fog", "dep_thunderstorm", "dep_rain", "dep_w_diff"]


def _corr(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 AND regr_count({b}, {a}) >= 2 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


TARGET_CORRELATIONS_SQL = (
    ", r AS (" + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {_corr(c, 'dep_del15')} AS r FROM {_FRESH}"
                                     for c in _NUMERIC)
    + ") SELECT \"column\", r, CAST(ROW_NUMBER() OVER (ORDER BY r DESC NULLS LAST, \"column\") AS INTEGER) AS position FROM r")

_MATRIX = ["dep_del15", "prev_fl_del", "crs_dep_hour", "dep_thunderstorm", "arr_slot_controlled"]
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, round_even({_corr(a, b)}, 3) AS r FROM {_FRESH}" for a in _MATRIX for b in _MATRIX)

STATION_REVIEW_QUEUE_SQL = """
, legs AS (
    SELECT code, count(*) AS legs FROM (
        SELECT origin AS code FROM clean_flights UNION ALL SELECT dest FROM clean_flights WHERE dest <> origin)
    GROUP BY code
)
SELECT m.iata_code, m.airport_name, m.nearest_name AS matched_stn_name, m.distance_km,
    CAST(COALESCE(l.legs, 0) AS BIGINT) AS legs
FROM matched_airports m LEFT JOIN legs l ON m.iata_code = l.code
WHERE m.own_match = 0 AND m.iata_code NOT IN (SELECT iata_code FROM station_reviews)"""

DUPLICATE_FLIGHT_REPORT_SQL = """
, d AS (SELECT *, count(*) AS n FROM flight_legs WHERE TAIL_NUM IS NOT NULL GROUP BY ALL),
k AS (
    SELECT TAIL_NUM, FL_DATE, CRS_DEP_TIME, CRS_ARR_TIME, ORIGIN, DEST, sum(n) AS rows, count(*) AS distinct_rows,
        list_filter([
            CASE WHEN count(DISTINCT MKT_CARRIER) > 1 OR (count(MKT_CARRIER) > 0 AND count(MKT_CARRIER) < count(*)) THEN 'MKT_CARRIER' END,
            CASE WHEN count(DISTINCT MKT_CARRIER_AIRLINE_ID) > 1 OR (count(MKT_CARRIER_AIRLINE_ID) > 0 AND count(MKT_CARRIER_AIRLINE_ID) < count(*)) THEN 'MKT_CARRIER_AIRLINE_ID' END,
            CASE WHEN count(DISTINCT MKT_CARRIER_FL_NUM) > 1 OR (count(MKT_CARRIER_FL_NUM) > 0 AND count(MKT_CARRIER_FL_NUM) < count(*)) THEN 'MKT_CARRIER_FL_NUM' END,
            CASE WHEN count(DISTINCT ORIGIN_AIRPORT_ID) > 1 OR (count(ORIGIN_AIRPORT_ID) > 0 AND count(ORIGIN_AIRPORT_ID) < count(*)) THEN 'ORIGIN_AIRPORT_ID' END,
            CASE WHEN count(DISTINCT ORIGIN_CITY_MARKET_ID) > 1 OR (count(ORIGIN_CITY_MARKET_ID) > 0 AND count(ORIGIN_CITY_MARKET_ID) < count(*)) THEN 'ORIGIN_CITY_MARKET_ID' END,
            CASE WHEN count(DISTINCT ORIGIN_CITY_NAME) > 1 OR (count(ORIGIN_CITY_NAME) > 0 AND count(ORIGIN_CITY_NAME) < count(*)) THEN 'ORIGIN_CITY_NAME' END,
            CASE WHEN count(DISTINCT ORIGIN_STATE_NM) > 1 OR (count(ORIGIN_STATE_NM) > 0 AND count(ORIGIN_STATE_NM) < count(*)) THEN 'ORIGIN_STATE_NM' END,
            CASE WHEN count(DISTINCT DEST_AIRPORT_ID) > 1 OR (count(DEST_AIRPORT_ID) > 0 AND count(DEST_AIRPORT_ID) < count(*)) THEN 'DEST_AIRPORT_ID' END,
            CASE WHEN count(DISTINCT DEST_CITY_MARKET_ID) > 1 OR (count(DEST_CITY_MARKET_ID) > 0 AND count(DEST_CITY_MARKET_ID) < count(*)) THEN 'DEST_CITY_MARKET_ID' END,
            CASE WHEN count(DISTINCT DEST_CITY_NAME) > 1 OR (count(DEST_CITY_NAME) > 0 AND count(DEST_CITY_NAME) < count(*)) THEN 'DEST_CITY_NAME' END,
            CASE WHEN count(DISTINCT DEST_STATE_NM) > 1 OR (count(DEST_STATE_NM) > 0 AND count(DEST_STATE_NM) < count(*)) THEN 'DEST_STATE_NM' END,
            CASE WHEN count(DISTINCT DEP_TIME) > 1 OR (count(DEP_TIME) > 0 AND count(DEP_TIME) < count(*)) THEN 'DEP_TIME' END,
            CASE WHEN count(DISTINCT DEP_DEL15) > 1 OR (count(DEP_DEL15) > 0 AND count(DEP_DEL15) < count(*)) THEN 'DEP_DEL15' END,
            CASE WHEN count(DISTINCT ARR_TIME) > 1 OR (count(ARR_TIME) > 0 AND count(ARR_TIME) < count(*)) THEN 'ARR_TIME' END
        ], lambda x: x IS NOT NULL) AS differing_columns
    FROM d GROUP BY TAIL_NUM, FL_DATE, CRS_DEP_TIME, CRS_ARR_TIME, ORIGIN, DEST HAVING sum(n) > 1
)
SELECT TAIL_NUM AS tail_num, FL_DATE AS fl_date, CRS_DEP_TIME AS crs_dep_time, CRS_ARR_TIME AS crs_arr_time,
    ORIGIN AS origin, DEST AS dest, CAST(rows AS BIGINT) AS rows, distinct_rows, differing_columns FROM k"""

LIVE_ORIGIN_DELAY_BOARD_SQL = """
, f AS (
    SELECT FL_DATE, MKT_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
        max(CASE WHEN DEP_DEL15 = 1 THEN 1 ELSE 0 END) AS d, max(CASE WHEN DEP_TIME IS NOT NULL THEN 1 ELSE 0 END) AS a
    FROM flight_legs GROUP BY ALL
)
SELECT ORIGIN AS origin, FL_DATE AS fl_date, count(*) AS flights, CAST(count_if(d = 1) AS BIGINT) AS delayed,
    CAST(count_if(a = 0) AS BIGINT) AS cancelled
FROM f GROUP BY 1, 2"""

CLASS_WEIGHTS_SQL = f"""
SELECT {FLIGHT_KEY}, dep_del15, CAST(CASE WHEN dep_del15 = 1 THEN 0.67 ELSE 0.33 END AS DOUBLE) AS weight
FROM {_FRESH}"""

BASELINE_CLASSIFICATION_REPORT_SQL = f"""
, c AS (
    SELECT CAST(count_if(dep_del15 = 0 AND prev_fl_del = 0) AS DOUBLE) AS tn,
        CAST(count_if(dep_del15 = 0 AND prev_fl_del = 1) AS DOUBLE) AS fp,
        CAST(count_if(dep_del15 = 1 AND prev_fl_del = 0) AS DOUBLE) AS fn,
        CAST(count_if(dep_del15 = 1 AND prev_fl_del = 1) AS DOUBLE) AS tp
    FROM {_FRESH}
), m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n
    FROM c
), f AS (
    SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
        CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
    CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END, CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END,
    CAST(n AS BIGINT) FROM f"""

RANK_WEATHER_CANDIDATES_SQL = f"""
SELECT {FLIGHT_KEY}, report_datetime, dep_w_diff,
    CAST(ROW_NUMBER() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY dep_w_diff, report_datetime, wind_speed,
        wind_gust_speed, visibility, fog, thunderstorm, rain) AS INTEGER) AS row_num
FROM weather_pairs"""

CARRIER_DAILY_PUNCTUALITY_SQL = """
SELECT MKT_CARRIER AS mkt_carrier, CAST(crs_dep_datetime AS DATE) AS crs_dep_date, count(*) AS legs,
    CAST(sum(del15) AS BIGINT) AS delayed, sum(del15) / count(*) AS delayed_share,
    CAST(sum(aircraft_swap) AS BIGINT) AS swapped, sum(aircraft_swap) / count(*) AS swap_share
FROM leg_sequence GROUP BY 1, 2"""

STATION_REPORT_GAPS_SQL = """
, g AS (
    SELECT station_name, report_date,
        date_diff('minute', LAG(report_datetime) OVER (PARTITION BY station_name, report_date ORDER BY report_datetime),
                  report_datetime) AS gap
    FROM clean_weather
)
SELECT station_name, report_date, count(*) AS reports, CAST(max(gap) AS INTEGER) AS longest_gap_minutes
FROM g GROUP BY 1, 2"""

INCREMENTAL_FLIGHT_REFRESH_SQL = "SELECT * FROM clean_flights WHERE crs_dep_date >= DATE '2019-11-01'"

BUILD_ARRIVAL_WEATHER_TABLE_SQL = f"""
SELECT a.{FLIGHT_KEY.replace(", ", ", a.")}, a.dep_del15, a.dep_w_diff,
    w.report_datetime AS arr_report_datetime, w.wind_speed AS arr_wind_speed, w.wind_gust_speed AS arr_wind_gust_speed,
    w.visibility AS arr_visibility, w.fog AS arr_fog, w.thunderstorm AS arr_thunderstorm, w.rain AS arr_rain,
    CAST(abs(date_diff('minute', w.report_datetime, a.crs_arr_datetime)) AS INTEGER) AS arr_w_diff
FROM analysis a LEFT JOIN clean_weather w ON w.station_name = a.arr_station AND w.report_date = a.crs_arr_date
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.{FLIGHT_KEY.replace(", ", ", a.")} ORDER BY arr_w_diff, w.report_datetime,
    w.wind_speed NULLS FIRST, w.wind_gust_speed NULLS FIRST, w.visibility NULLS FIRST, w.fog, w.thunderstorm, w.rain) = 1"""

STORM_DELAY_AFTERMATH_SQL = """
, since AS (
    SELECT dep_del15, (SELECT max(report_datetime) FROM clean_weather w WHERE w.thunderstorm = 1
        AND w.station_name = a.dep_station AND w.report_datetime <= a.crs_dep_datetime) AS storm, crs_dep_datetime
    FROM analysis a
)
SELECT CAST(CASE WHEN storm IS NULL THEN 24 ELSE least(24, floor(epoch(crs_dep_datetime - storm) / 3600)) END AS INTEGER) AS hours_since,
    count(*) AS flights, count(*) FILTER (dep_del15 = 1) AS delayed, count(*) FILTER (dep_del15 = 1) / count(*) AS delay_share
FROM since GROUP BY 1"""

BUILD_AIRPORT_LOAD_TABLE_SQL = """
WITH days AS (
    SELECT *, CASE WHEN CRS_DEP_TIME < CRS_ARR_TIME OR CRS_DEP_TIME - CRS_ARR_TIME BETWEEN 0 AND 799 THEN FL_DATE ELSE FL_DATE + 1 END AS arr_day
    FROM flight_legs
), flights AS (
    SELECT *, ROW_NUMBER() OVER () AS id FROM (SELECT DISTINCT MKT_CARRIER AS mkt_carrier, MKT_CARRIER_FL_NUM AS mkt_carrier_fl_num, ORIGIN AS origin, DEST AS dest,
        CAST(FL_DATE AS TIMESTAMP) + to_minutes(CAST((CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS BIGINT)) AS crs_dep_datetime,
        CAST(arr_day AS TIMESTAMP) + to_minutes(CAST((CRS_ARR_TIME // 100) * 60 + CRS_ARR_TIME % 100 AS BIGINT)) AS crs_arr_datetime
    FROM days)
), departures AS (
    SELECT f.id, count(*) AS n FROM flights f JOIN flights o ON o.origin = f.origin AND o.id <> f.id
        AND o.crs_dep_datetime BETWEEN f.crs_dep_datetime - INTERVAL 30 MINUTE AND f.crs_dep_datetime + INTERVAL 30 MINUTE GROUP BY 1
), arrivals AS (
    SELECT f.id, count(*) AS n FROM flights f JOIN flights o ON o.dest = f.origin AND o.id <> f.id
        AND o.crs_arr_datetime BETWEEN f.crs_dep_datetime - INTERVAL 30 MINUTE AND f.crs_dep_datetime + INTERVAL 30 MINUTE GROUP BY 1
)
SELECT f.* EXCLUDE (id), COALESCE(d.n, 0) AS departures_near, COALESCE(a.n, 0) AS arrivals_near
FROM flights f LEFT JOIN departures d ON d.id = f.id LEFT JOIN arrivals a ON a.id = f.id"""

BUILD_LATE_CONNECTION_TABLE_SQL = """
, landed AS (
    SELECT *, CASE WHEN ahead <= -720 THEN ahead + 1440 WHEN ahead > 720 THEN ahead - 1440 ELSE ahead END AS late_by
    FROM (SELECT *, (ARR_TIME // 100) * 60 + ARR_TIME % 100 - hour(crs_arr_datetime) * 60 - minute(crs_arr_datetime) AS ahead FROM leg_sequence)
), landed_utc AS (
    SELECT *, crs_arr_datetime + to_minutes(CAST(late_by AS BIGINT)) AS arr_local, timezone('UTC', timezone(dest_tz, arr_local)) AS u_arr,
        CASE WHEN timezone(dest_tz, timezone('UTC', u_arr - INTERVAL 1 HOUR)) = arr_local THEN u_arr - INTERVAL 1 HOUR ELSE u_arr END AS utc_arr
    FROM landed
), flights AS (
    SELECT MKT_CARRIER AS mkt_carrier, MKT_CARRIER_FL_NUM AS mkt_carrier_fl_num,
        CASE WHEN starts_with(TAIL_NUM, 'N') THEN TAIL_NUM ELSE 'N' || TAIL_NUM END AS tail, crs_dep_datetime, crs_arr_datetime,
        ORIGIN AS origin, DEST AS dest, del15, utc_crs_dep_datetime AS dep, utc_crs_arr_datetime AS arr, utc_arr
    FROM landed_utc
    QUALIFY ROW_NUMBER() OVER (PARTITION BY MKT_CARRIER, MKT_CARRIER_FL_NUM, tail, crs_dep_datetime, crs_arr_datetime, ORIGIN, DEST
        ORDER BY utc_dep_datetime DESC, utc_arr DESC, del15 DESC) = 1
)
SELECT f.mkt_carrier, f.mkt_carrier_fl_num, f.tail AS tail_num, f.crs_dep_datetime, f.crs_arr_datetime, f.origin, f.dest, f.del15 AS dep_del15,
    count(o.tail) AS feeders, count(o.tail) FILTER (o.utc_arr > f.dep - INTERVAL 30 MINUTE) AS late_feeders
FROM flights f LEFT JOIN flights o ON o.mkt_carrier = f.mkt_carrier AND o.tail <> f.tail AND o.dest = f.origin
    AND o.arr BETWEEN f.dep - INTERVAL 180 MINUTE AND f.dep - INTERVAL 30 MINUTE
GROUP BY ALL"""

_PLAIN = {
    "build_arrival_weather_table": BUILD_ARRIVAL_WEATHER_TABLE_SQL,
    "clean_weather": CLEAN_WEATHER_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "match_airport_stations": MATCH_AIRPORT_STATIONS_SQL,
    "extract_registrations": EXTRACT_REGISTRATIONS_SQL,
    "build_aircraft_ages": BUILD_AIRCRAFT_AGES_SQL,
    "registry_lookup_list": REGISTRY_LOOKUP_LIST_SQL,
    "registration_value_rejects": REGISTRATION_VALUE_REJECTS_SQL,
    "flight_star_join": FLIGHT_STAR_JOIN_SQL,
    "build_analysis_table": BUILD_ANALYSIS_TABLE_SQL,
    "foreign_key_audit": FOREIGN_KEY_AUDIT_SQL,
    "same_day_weather_pairs": SAME_DAY_WEATHER_PAIRS_SQL,
    "min_weather_gap": MIN_WEATHER_GAP_SQL,
    "aircraft_leg_sequence": AIRCRAFT_LEG_SEQUENCE_SQL,
    "analysis_row_funnel": ANALYSIS_ROW_FUNNEL_SQL,
    "tail_prefix_conflicts": TAIL_PREFIX_CONFLICTS_SQL,
    "model_input_table": MODEL_INPUT_TABLE_SQL,
    "baseline_confusion_matrix": BASELINE_CONFUSION_MATRIX_SQL,
    "delay_share_by_thunderstorm": DELAY_SHARE_BY_THUNDERSTORM_SQL,
    "delay_share_by_carrier": DELAY_SHARE_BY_CARRIER_SQL,
    "delay_share_by_gust": DELAY_SHARE_BY_GUST_SQL,
    "delay_share_by_hour": DELAY_SHARE_BY_HOUR_SQL,
    "delay_share_by_previous_delay": DELAY_SHARE_BY_PREVIOUS_DELAY_SQL,
    "delay_crosstab_by_route": DELAY_CROSSTAB_BY_ROUTE_SQL,
    "mean_weather_gap": MEAN_WEATHER_GAP_SQL,
    "weather_gap_distribution": WEATHER_GAP_DISTRIBUTION_SQL,
    "aircraft_age_distribution": AIRCRAFT_AGE_DISTRIBUTION_SQL,
    "aircraft_age_delay_share": AIRCRAFT_AGE_DELAY_SHARE_SQL,
    "report_freshness_coverage": REPORT_FRESHNESS_COVERAGE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "weather_stream_clean": CLEAN_WEATHER_SQL,
    "departure_weather_stream_match": BUILD_ANALYSIS_TABLE_SQL,
    "incremental_flight_refresh": INCREMENTAL_FLIGHT_REFRESH_SQL,
    "carrier_daily_punctuality": CARRIER_DAILY_PUNCTUALITY_SQL,
    "swap_rate_by_carrier": SWAP_RATE_BY_CARRIER_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "rank_weather_candidates": RANK_WEATHER_CANDIDATES_SQL,
}

# Queries whose text continues the WITH list (they start with ", name AS (...)").
_CONTINUED = {
    "page_failure_report": PAGE_FAILURE_REPORT_SQL,
    "nearest_weather_join_ties": NEAREST_WEATHER_JOIN_TIES_SQL,
    "top_routes_delay": TOP_ROUTES_DELAY_SQL,
    "top_origins_delay": TOP_ORIGINS_DELAY_SQL,
    "box_statistics": BOX_STATISTICS_SQL,
    "target_correlations": TARGET_CORRELATIONS_SQL,
    "station_review_queue": STATION_REVIEW_QUEUE_SQL,
    "duplicate_flight_report": DUPLICATE_FLIGHT_REPORT_SQL,
    "live_origin_delay_board": LIVE_ORIGIN_DELAY_BOARD_SQL,
    "station_report_gaps": STATION_REPORT_GAPS_SQL,
    "baseline_classification_report": BASELINE_CLASSIFICATION_REPORT_SQL,
    "storm_delay_aftermath": STORM_DELAY_AFTERMATH_SQL,
    "build_late_connection_table": BUILD_LATE_CONNECTION_TABLE_SQL,
}

# Raw-table-only queries that need no shared blocks.
_STANDALONE = {
    "weather_value_rejects": WEATHER_VALUE_REJECTS_SQL,
    "build_airport_load_table": BUILD_AIRPORT_LOAD_TABLE_SQL,
}


def reference_queries() -> dict[str, str]:
    """Job name to complete DuckDB SQL over the raw tables."""
    out = {name: with_blocks(sql) for name, sql in _PLAIN.items()}
    ctes = ",\n".join(f"{b} AS (\n{_block(b)}\n)" for b in BLOCKS)
    for name, sql in _CONTINUED.items():
        out[name] = f"WITH {ctes}\n{sql}"
    out.update(_STANDALONE)
    return out
