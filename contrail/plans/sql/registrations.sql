-- Registry fields of the latest successful fetch per address.
WITH latest AS (
    SELECT url, html, ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC, html ASC) AS r
    FROM registry_pages WHERE status = 200 AND html IS NOT NULL
), cells AS (
    SELECT 'N' || string_split(url, '=')[-1] AS tail_num,
        CASE WHEN regexp_matches(html, '<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Model"[^>]*>')
             THEN regexp_extract(html, '(?s)<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Model"[^>]*>(.*?)</', 1) END AS ac_model,
        CASE WHEN regexp_matches(html, '<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Engine Model"[^>]*>')
             THEN regexp_extract(html, '(?s)<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Engine Model"[^>]*>(.*?)</', 1) END AS eng_model,
        CASE WHEN regexp_matches(html, '<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Mfr Year"[^>]*>')
             THEN regexp_extract(html, '(?s)<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Mfr Year"[^>]*>(.*?)</', 1) END AS man_yr,
        CASE WHEN regexp_matches(html, '<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Year Manufacturer"[^>]*>')
             THEN regexp_extract(html, '(?s)<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Year Manufacturer"[^>]*>(.*?)</', 1) END AS dreg_man_yr,
        CASE WHEN regexp_matches(html, '<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Cancel Date"[^>]*>')
             THEN regexp_extract(html, '(?s)<[A-Za-z][A-Za-z0-9]*[^>]*\sdata-label="Cancel Date"[^>]*>(.*?)</', 1) END AS cncl_date
    FROM latest WHERE r = 1
)
SELECT tail_num,
    regexp_replace(ac_model, '^\s+|\s+$', '', 'g') AS ac_model,
    regexp_replace(eng_model, '^\s+|\s+$', '', 'g') AS eng_model,
    regexp_replace(man_yr, '^\s+|\s+$', '', 'g') AS man_yr,
    regexp_replace(dreg_man_yr, '^\s+|\s+$', '', 'g') AS dreg_man_yr,
    regexp_replace(cncl_date, '^\s+|\s+$', '', 'g') AS cncl_date
FROM cells
