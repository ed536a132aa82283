SELECT coalesce(shard::VARCHAR, 'all') AS scope, count(*) AS messages,
    count(*) - count(DISTINCT (shard, shard_offset)) AS redelivered, min(sent_at) AS first_at, max(sent_at) AS last_at,
    (epoch_us(max(last_at) OVER ()) - epoch_us(first_at)) // 1000000 AS uptime_seconds,
    (epoch_us(max(last_at) OVER ()) - epoch_us(last_at)) // 1000000 AS last_age_seconds
FROM delay_messages
GROUP BY ROLLUP (shard)
HAVING count(*) > 0
