-- One row per flight key: nearest report, then the earlier report, then the smallest row.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY tail_num, crs_dep_datetime, crs_arr_datetime, origin, dest
        ORDER BY dep_w_diff, report_datetime,
            crs_dep_datetime NULLS FIRST, crs_dep_date NULLS FIRST, crs_dep_time NULLS FIRST, dep_hour NULLS FIRST,
            crs_arr_datetime NULLS FIRST, crs_arr_date NULLS FIRST, crs_arr_time NULLS FIRST, mkt_carrier NULLS FIRST,
            mkt_carrier_airline_id NULLS FIRST, mkt_carrier_fl_num NULLS FIRST, tail_num NULLS FIRST,
            origin_airport_id NULLS FIRST, origin NULLS FIRST, origin_city_market_id NULLS FIRST,
            origin_city_name NULLS FIRST, origin_state_nm NULLS FIRST, dest_airport_id NULLS FIRST, dest NULLS FIRST,
            dest_city_market_id NULLS FIRST, dest_city_name NULLS FIRST, dest_state_nm NULLS FIRST,
            dep_slot_controlled NULLS FIRST, arr_slot_controlled NULLS FIRST, dep_del15 NULLS FIRST,
            prev_fl_del NULLS FIRST, aircraft_age NULLS FIRST, dep_station NULLS FIRST, arr_station NULLS FIRST,
            report_datetime NULLS FIRST, report_date NULLS FIRST, report_time NULLS FIRST, wind_speed NULLS FIRST,
            wind_gust_speed NULLS FIRST, visibility NULLS FIRST, fog NULLS FIRST, thunderstorm NULLS FIRST,
            rain NULLS FIRST) AS r
    FROM weather_pairs
)
SELECT crs_dep_datetime, crs_dep_date, crs_dep_time, dep_hour AS crs_dep_hour, crs_arr_datetime, crs_arr_date,
    crs_arr_time, mkt_carrier, mkt_carrier_airline_id, mkt_carrier_fl_num, tail_num, origin_airport_id, origin,
    origin_city_market_id, origin_city_name, origin_state_nm, dest_airport_id, dest, dest_city_market_id,
    dest_city_name, dest_state_nm, dep_slot_controlled, arr_slot_controlled, dep_del15, prev_fl_del, aircraft_age,
    dep_station, arr_station, report_datetime AS dep_report_datetime, report_date AS dep_report_date,
    report_time AS dep_report_time, wind_speed AS dep_wind_speed, wind_gust_speed AS dep_wind_gust_speed,
    visibility AS dep_visibility, fog AS dep_fog, thunderstorm AS dep_thunderstorm, rain AS dep_rain, dep_w_diff
FROM ranked WHERE r = 1
