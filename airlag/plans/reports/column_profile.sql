WITH cells AS (
    FROM (
        SELECT COLUMNS('^(year|month|arr_.*|.*_ct|.*_delay)$')::DOUBLE AS "\0" FROM flights
        UNION ALL BY NAME SELECT NULL AS year
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
usable AS (SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS value FROM cells)
SELECT column_name, count(value) AS present, (SELECT count(*) FROM flights) - count(value) AS missing,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM usable
GROUP BY column_name
