WITH cells AS (SELECT trim(coalesce(COLUMNS(*), ''), ${white_space}) AS "\0" FROM history_csv),
numbers AS (
    SELECT carrier, carrier_name, airport, airport_name,
        CASE WHEN regexp_full_match(COLUMNS('^(year|month|arr_.*|.*_ct|.*_delay)$'), ${number_pattern})
            THEN COLUMNS('^(year|month|arr_.*|.*_ct|.*_delay)$')::DOUBLE ELSE 0 END AS "\0"
    FROM cells
),
typed AS (
    SELECT trunc(least(greatest(year, 0), 65535))::INT AS year, trunc(least(greatest(month, 0), 255))::INT AS month,
        carrier, carrier_name, airport, airport_name,
        greatest(COLUMNS('^.*_ct$'), 0) AS "\0",
        trunc(least(greatest(COLUMNS('^(arr_.*|.*_delay)$'), 0), 4294967295))::BIGINT AS "\0"
    FROM numbers
    WHERE isfinite(COLUMNS('^(year|month|arr_.*|.*_delay)$'))
)
SELECT printf('%d%02d%s%s', year, month, carrier, airport) AS id, year, month, carrier, carrier_name, airport,
    airport_name, arr_flights, arr_del15, COLUMNS('_ct$'), arr_cancelled, arr_diverted, COLUMNS('_delay$')
FROM typed
