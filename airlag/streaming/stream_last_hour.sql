WITH minutes AS ${stream_throughput},
hour AS (
    SELECT (SELECT max(minute_start) FROM minutes) - to_minutes(ago) AS minute_start, ago::INT AS minutes_ago
    FROM range(1, 61) AS steps(ago)
)
SELECT minute_start, minutes_ago, coalesce(messages, 0) AS messages,
    first(coalesce(messages, 0)) OVER (ORDER BY minutes_ago) AS current_rate
FROM hour LEFT JOIN minutes USING (minute_start)
WHERE minute_start >= (SELECT min(minute_start) FROM minutes)
