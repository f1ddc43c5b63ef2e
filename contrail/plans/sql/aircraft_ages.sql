-- Age in whole years (half to even) on 2019-08-01 from validated build years.
WITH v AS (
    SELECT tail_num,
        CASE WHEN regexp_full_match(man_yr, '(19|20)[0-9]{2}') THEN CAST(man_yr AS INTEGER) END AS y1,
        CASE WHEN regexp_full_match(dreg_man_yr, '(19|20)[0-9]{2}') THEN CAST(dreg_man_yr AS INTEGER) END AS y2,
        CASE WHEN regexp_full_match(cncl_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/(19|20)[0-9]{2}')
             THEN CAST(try_strptime(cncl_date, '%m/%d/%Y') AS DATE) END AS cancelled
    FROM registrations
), y AS (
    SELECT tail_num, CASE WHEN cancelled >= DATE '2019-08-01' THEN y2 ELSE y1 END AS yr FROM v
)
SELECT tail_num,
    CAST(round_even(CAST(date_diff('day', make_date(yr, 6, 30), DATE '2019-08-01') AS DOUBLE) / 365.2425, 0) AS DOUBLE) AS aircraft_age
FROM y
