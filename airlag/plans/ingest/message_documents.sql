-- Each message once, with its payload as text and as JSON where it is valid as such.
SELECT DISTINCT shard, shard_offset, sent_at, payload, try(decode(payload)) AS text,
    CASE WHEN json_valid(text) THEN text END AS document
FROM delay_messages
