-- Active airport rows with their nearest station (ties to the lowest name), the
-- distance and the name test, by comparing every station (a check, not the job's method).
WITH codes AS (
    SELECT origin AS iata_code FROM clean_flights UNION SELECT dest FROM clean_flights
), airports AS (
    SELECT ident, s.iata_code, name AS airport_name,
        TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS lat,
        TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS lon
    FROM airport_sites s JOIN codes c ON s.iata_code = c.iata_code
    WHERE len(string_split(coordinates, ',')) = 2
), points AS (
    SELECT * FROM airports WHERE lat IS NOT NULL AND lon IS NOT NULL
), stations AS (
    SELECT DISTINCT NAME AS station_name, LATITUDE AS slat, LONGITUDE AS slon FROM weather_reports
    WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
), dist AS (
    SELECT p.*, st.station_name,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(slat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(slat)) * pow(sin(radians(slon - lon) / 2), 2)))) AS km
    FROM points p CROSS JOIN stations st
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ident ORDER BY km, station_name) AS r FROM dist
)
SELECT ident, iata_code, airport_name, station_name AS nearest_name, km AS distance_km,
    CASE WHEN contains(station_name, upper(airport_name)) THEN 1 ELSE 0 END AS own_match
FROM ranked WHERE r = 1
