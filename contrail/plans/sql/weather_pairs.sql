-- Every star row paired with every same-date report of its departure station, with the gap.
SELECT f.*, w.report_datetime, w.report_date, w.report_time, w.wind_speed, w.wind_gust_speed, w.visibility,
    w.fog, w.thunderstorm, w.rain,
    CAST(abs(date_diff('minute', f.crs_dep_datetime, w.report_datetime)) AS INTEGER) AS dep_w_diff
FROM flight_star_join f JOIN clean_weather w ON w.station_name = f.dep_station AND w.report_date = f.crs_dep_date
