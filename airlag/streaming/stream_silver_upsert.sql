SELECT carrier, airport, year, month, carrier_name, airport_name, arr_flights, arr_del15,
    arr_del15 / arr_flights AS delay_rate, COLUMNS('_ct$'), arr_cancelled, arr_diverted, arr_delay,
    sent_at, shard, shard_offset
FROM ${stream_ingest}
WHERE month BETWEEN 1 AND 12 AND carrier <> '' AND airport <> '' AND arr_flights > 0
QUALIFY row_number() OVER (
    PARTITION BY carrier, airport, year, month ORDER BY sent_at DESC, shard DESC, shard_offset DESC
) = 1
