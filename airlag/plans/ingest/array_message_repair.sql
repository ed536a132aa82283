WITH lines AS (
    SELECT shard, shard_offset, [element.id, entry.id] AS position, entry.value ->> '$' AS line
    FROM ${message_documents}, json_each(document) AS element, json_each(element.value) AS entry
    WHERE json_type(document) = 'ARRAY' AND element.type = 'OBJECT' AND entry.type = 'VARCHAR'
        AND trim(entry.key, ${white_space}) IN ('{', '}')
),
halves AS (
    SELECT shard, shard_offset, position, line[:instr(line, ':') - 1] AS field_name,
        line[instr(line, ':') + 1:] AS field_value
    FROM lines
    WHERE contains(line, ':')
),
fields AS (
    SELECT shard, shard_offset, position,
        trim(trim(trim(COLUMNS('^field_.*'), ${white_space}), '"'), ${white_space}) AS "\0"
    FROM halves
)
SELECT shard, shard_offset, field_name, arg_max(field_value, position) AS field_value
FROM fields
WHERE field_name <> ''
GROUP BY ALL
