SELECT shard, shard_offset, sent_at, reason, octet_length(payload)::INT AS payload_bytes
FROM ${parsed_messages}
WHERE reason IS NOT NULL
