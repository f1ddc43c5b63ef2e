-- Cleaned legs: sequenced legs without swapped aircraft, registration with its 'N'.
SELECT
    crs_dep_datetime, CAST(crs_dep_datetime AS DATE) AS crs_dep_date, strftime(crs_dep_datetime, '%H:%M:%S') AS crs_dep_time,
    CAST(hour(crs_dep_datetime) AS INTEGER) AS dep_hour,
    crs_arr_datetime, CAST(crs_arr_datetime AS DATE) AS crs_arr_date, strftime(crs_arr_datetime, '%H:%M:%S') AS crs_arr_time,
    MKT_CARRIER AS mkt_carrier, MKT_CARRIER_AIRLINE_ID AS mkt_carrier_airline_id, MKT_CARRIER_FL_NUM AS mkt_carrier_fl_num,
    CASE WHEN starts_with(TAIL_NUM, 'N') THEN TAIL_NUM ELSE 'N' || TAIL_NUM END AS tail_num,
    ORIGIN_AIRPORT_ID AS origin_airport_id, ORIGIN AS origin, ORIGIN_CITY_MARKET_ID AS origin_city_market_id,
    ORIGIN_CITY_NAME AS origin_city_name, ORIGIN_STATE_NM AS origin_state_nm,
    DEST_AIRPORT_ID AS dest_airport_id, DEST AS dest, DEST_CITY_MARKET_ID AS dest_city_market_id,
    DEST_CITY_NAME AS dest_city_name, DEST_STATE_NM AS dest_state_nm,
    CASE WHEN ORIGIN IN ('JFK', 'DCA', 'LGA', 'EWR', 'SFO', 'LAX', 'ORD') THEN 1 ELSE 0 END AS dep_slot_controlled,
    CASE WHEN DEST IN ('JFK', 'DCA', 'LGA', 'EWR', 'SFO', 'LAX', 'ORD') THEN 1 ELSE 0 END AS arr_slot_controlled,
    del15 AS dep_del15, CAST(prev_fl_del AS INTEGER) AS prev_fl_del
FROM leg_sequence
WHERE aircraft_swap = 0
