-- Complete, zoned legs with local and UTC times, ordered per registration as given,
-- with previous-leg delay, scheduled turnaround and swap flag.
WITH complete AS (
    SELECT * FROM flight_legs
    WHERE FL_DATE IS NOT NULL AND MKT_CARRIER IS NOT NULL AND MKT_CARRIER_AIRLINE_ID IS NOT NULL
      AND MKT_CARRIER_FL_NUM IS NOT NULL AND TAIL_NUM IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL
      AND ORIGIN IS NOT NULL AND ORIGIN_CITY_MARKET_ID IS NOT NULL AND ORIGIN_CITY_NAME IS NOT NULL
      AND ORIGIN_STATE_NM IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL AND DEST IS NOT NULL
      AND DEST_CITY_MARKET_ID IS NOT NULL AND DEST_CITY_NAME IS NOT NULL AND DEST_STATE_NM IS NOT NULL
      AND CRS_DEP_TIME IS NOT NULL AND DEP_TIME IS NOT NULL AND DEP_DEL15 IS NOT NULL
      AND CRS_ARR_TIME IS NOT NULL AND ARR_TIME IS NOT NULL
), zoned AS (
    SELECT l.*, zo.iana_tz AS origin_tz, zd.iana_tz AS dest_tz
    FROM complete l JOIN airport_zones zo ON l.ORIGIN = zo.iata_code JOIN airport_zones zd ON l.DEST = zd.iata_code
), clocks AS (
    SELECT *,
        CASE WHEN DEP_TIME = 2400 THEN 0 ELSE DEP_TIME END AS dep_hhmm,
        CASE WHEN CRS_DEP_TIME < CRS_ARR_TIME OR (CRS_DEP_TIME - CRS_ARR_TIME) BETWEEN 0 AND 799
             THEN FL_DATE ELSE FL_DATE + 1 END AS arr_day
    FROM zoned
), local_times AS (
    SELECT *,
        CAST(FL_DATE AS TIMESTAMP) + to_minutes(CAST((CRS_DEP_TIME // 100) * 60 + CRS_DEP_TIME % 100 AS BIGINT)) AS crs_dep_datetime,
        CAST(arr_day AS TIMESTAMP) + to_minutes(CAST((CRS_ARR_TIME // 100) * 60 + CRS_ARR_TIME % 100 AS BIGINT)) AS crs_arr_datetime,
        CAST(CASE WHEN dep_hhmm > CRS_DEP_TIME OR CRS_DEP_TIME - dep_hhmm < 100 THEN FL_DATE ELSE FL_DATE + 1 END AS TIMESTAMP)
            + to_minutes(CAST((dep_hhmm // 100) * 60 + dep_hhmm % 100 AS BIGINT)) AS dep_datetime,
        CAST(DEP_DEL15 AS INTEGER) AS del15
    FROM clocks
), utc_first AS (
    -- Zone rules pick the later instant in a daylight-saving overlap; take the earlier one.
    SELECT *,
        timezone('UTC', timezone(origin_tz, dep_datetime)) AS u_dep,
        timezone('UTC', timezone(origin_tz, crs_dep_datetime)) AS u_crs_dep,
        timezone('UTC', timezone(dest_tz, crs_arr_datetime)) AS u_crs_arr
    FROM local_times
), utc AS (
    SELECT *,
        CASE WHEN timezone(origin_tz, timezone('UTC', u_dep - INTERVAL 1 HOUR)) = dep_datetime
             THEN u_dep - INTERVAL 1 HOUR ELSE u_dep END AS utc_dep_datetime,
        CASE WHEN timezone(origin_tz, timezone('UTC', u_crs_dep - INTERVAL 1 HOUR)) = crs_dep_datetime
             THEN u_crs_dep - INTERVAL 1 HOUR ELSE u_crs_dep END AS utc_crs_dep_datetime,
        CASE WHEN timezone(dest_tz, timezone('UTC', u_crs_arr - INTERVAL 1 HOUR)) = crs_arr_datetime
             THEN u_crs_arr - INTERVAL 1 HOUR ELSE u_crs_arr END AS utc_crs_arr_datetime
    FROM utc_first
), ordered AS (
    SELECT *,
        CAST(ROW_NUMBER() OVER w AS INTEGER) AS leg_seq,
        COALESCE(LAG(del15) OVER w, 0) AS prev_fl_del,
        CAST(COALESCE(date_diff('minute', LAG(utc_crs_arr_datetime) OVER w, utc_crs_dep_datetime), 60) AS INTEGER) AS arr_dep_diff
    FROM utc
    WINDOW w AS (PARTITION BY TAIL_NUM ORDER BY utc_dep_datetime, crs_dep_datetime, crs_arr_datetime, ORIGIN, DEST,
                 MKT_CARRIER, MKT_CARRIER_FL_NUM, ARR_TIME, del15, utc_crs_arr_datetime)
)
SELECT *, CASE WHEN arr_dep_diff < 20 THEN 1 ELSE 0 END AS aircraft_swap FROM ordered
