-- Cleaned weather reports: one row per raw report whose DATE parses.
SELECT
    NAME AS station_name,
    TRY_CAST("DATE" AS TIMESTAMP) AS report_datetime,
    CAST(TRY_CAST("DATE" AS TIMESTAMP) AS DATE) AS report_date,
    strftime(TRY_CAST("DATE" AS TIMESTAMP), '%H:%M:%S') AS report_time,
    CASE WHEN regexp_full_match(HourlyWindSpeed, '[0-9]{1,2}') THEN CAST(HourlyWindSpeed AS INTEGER) ELSE 0 END AS wind_speed,
    CASE WHEN regexp_full_match(HourlyWindGustSpeed, '[0-9]{1,2}') THEN CAST(HourlyWindGustSpeed AS INTEGER)
         WHEN regexp_full_match(HourlyWindSpeed, '[0-9]{1,2}') THEN CAST(HourlyWindSpeed AS INTEGER) ELSE 0 END AS wind_gust_speed,
    CASE WHEN regexp_full_match(HourlyVisibility, '([0-9]|10)(\.[0-9]+)?') THEN CAST(HourlyVisibility AS DOUBLE) ELSE 10.0 END AS visibility,
    CASE WHEN contains(HourlyPresentWeatherType, 'FG') THEN 1 ELSE 0 END AS fog,
    CASE WHEN contains(HourlyPresentWeatherType, 'TS') THEN 1 ELSE 0 END AS thunderstorm,
    CASE WHEN contains(HourlyPresentWeatherType, 'RA') THEN 1 ELSE 0 END AS rain
FROM weather_reports
WHERE TRY_CAST("DATE" AS TIMESTAMP) IS NOT NULL
