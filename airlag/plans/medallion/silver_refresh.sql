SELECT year, month, carrier, coalesce(carrier_name, '') AS carrier_name, airport,
    coalesce(airport_name, '') AS airport_name, arr_flights, coalesce(arr_del15, 0) AS arr_del15,
    coalesce(arr_del15, 0) / arr_flights AS delay_rate,
    coalesce(COLUMNS('^(.*_ct|arr_cancelled|arr_diverted|arr_delay)$'), 0) AS "\0",
    if(arr_del15 IS NULL, 0.5, 1)::DOUBLE AS data_quality_score, row_id AS bronze_id
FROM flights
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND carrier <> '' AND airport <> '' AND arr_flights > 0
QUALIFY row_number() OVER (
    PARTITION BY carrier, airport, year, month ORDER BY ingestion_timestamp DESC, row_id DESC
) = 1
