-- Cleaned legs with aircraft age and verified departure and arrival stations.
SELECT f.*, a.aircraft_age, d.matched_stn_name AS dep_station, r.matched_stn_name AS arr_station
FROM clean_flights f
JOIN aircraft_ages a ON f.tail_num = a.tail_num
JOIN station_map d ON f.origin = d.iata_code AND d.correct_match = 1
JOIN station_map r ON f.dest = r.iata_code AND r.correct_match = 1
