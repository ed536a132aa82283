WITH candidates AS (
    SELECT *, 'landed' AS source, 1 AS loaded, rank() OVER (ORDER BY ingestion_timestamp, row_id) AS standing
    FROM flights
    UNION ALL BY NAME
    SELECT *, 'history' AS source, 2 AS loaded, rank() OVER (ORDER BY arr_flights, arr_del15) AS standing
    FROM ${coerced_history}
    UNION ALL BY NAME
    SELECT *, 'stream' AS source, 3 AS loaded, rank() OVER (ORDER BY sent_at, shard, shard_offset) AS standing
    FROM ${stream_ingest}
)
SELECT carrier, airport, year, month, source, arr_flights, coalesce(arr_del15, 0) AS arr_del15,
    coalesce(arr_del15, 0) / arr_flights AS delay_rate, count(*) OVER route_month AS versions
FROM candidates
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND carrier <> '' AND airport <> '' AND arr_flights > 0
WINDOW route_month AS (PARTITION BY carrier, airport, year, month)
QUALIFY row_number() OVER (route_month ORDER BY loaded DESC, standing DESC) = 1
