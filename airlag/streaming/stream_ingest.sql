WITH fields AS (
    SELECT shard, shard_offset, sent_at, texts.id, numbers.year, numbers.month, texts.carrier, texts.carrier_name,
        texts.airport, texts.airport_name, numbers.arr_flights, numbers.arr_del15, numbers.carrier_ct,
        numbers.weather_ct, numbers.nas_ct, numbers.security_ct, numbers.late_aircraft_ct, numbers.arr_cancelled,
        numbers.arr_diverted, numbers.arr_delay, numbers.carrier_delay, numbers.weather_delay, numbers.nas_delay,
        numbers.security_delay, numbers.late_aircraft_delay
    FROM ${parsed_messages}
    WHERE reason IS NULL
),
typed AS (
    SELECT shard, shard_offset, sent_at, id,
        trunc(least(greatest(year, 0), 65535))::INT AS year, trunc(least(greatest(month, 0), 255))::INT AS month,
        coalesce(COLUMNS('^(carrier|airport)(_name)?$'), '') AS "\0",
        greatest(COLUMNS('^.*_ct$'), 0) AS "\0",
        trunc(least(greatest(COLUMNS('^(arr_.*|.*_delay)$'), 0), 4294967295))::BIGINT AS "\0"
    FROM fields
)
SELECT shard, shard_offset, sent_at, coalesce(id, printf('%d%02d%s%s', year, month, carrier, airport)) AS id,
    year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, COLUMNS('_ct$'),
    arr_cancelled, arr_diverted, COLUMNS('_delay$')
FROM typed
