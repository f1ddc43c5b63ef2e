-- Airport-station map after review verdicts.
SELECT m.iata_code, m.airport_name, COALESCE(r.matched_stn_name, m.nearest_name) AS matched_stn_name,
    CAST(COALESCE(r.correct_match, m.own_match) AS INTEGER) AS correct_match
FROM matched_airports m LEFT JOIN station_reviews r ON m.iata_code = r.iata_code
