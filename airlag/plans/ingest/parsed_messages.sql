-- Each message with its fields by name, as text and as numbers, and the reason if it is rejected.
WITH messages AS ${message_documents},
fields AS (
    SELECT shard, shard_offset, entry.key AS name, arg_max_null(entry.value ->> '$', entry.id) AS value
    FROM messages, json_each(document) AS entry
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL
    UNION ALL
    SELECT * FROM ${array_message_repair}
),
cells AS (SELECT *, trim(value, ${white_space}) AS cell FROM fields),
records AS (
    SELECT shard, shard_offset, map_from_entries(list((name, value))) AS texts,
        map_from_entries(list((name, CASE WHEN regexp_full_match(cell, ${number_pattern}) THEN cell::DOUBLE END)))
            AS numbers
    FROM cells
    GROUP BY shard, shard_offset
)
SELECT *,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) NOT IN ('OBJECT', 'ARRAY') THEN 'not_a_record'
        WHEN json_type(document) = 'ARRAY' AND json_array_length(document) = 0 THEN 'empty_array'
        WHEN json_type(document) = 'ARRAY' AND texts IS NULL THEN 'no_fields'
        WHEN list_bool_or([
            isinf(numbers[name]) FOR name IN [
                'year', 'month', 'arr_flights', 'arr_del15', 'arr_cancelled', 'arr_diverted', 'arr_delay',
                'carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay'
            ]
        ]) THEN 'infinite_number'
    END AS reason
FROM messages LEFT JOIN records USING (shard, shard_offset)
