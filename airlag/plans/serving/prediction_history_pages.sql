WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY logged_at DESC NULLS LAST, request_id) - 1 AS position
    FROM prediction_log
    WHERE risk_category = 'critical' AND year = 2026
)
SELECT position // 50 + 1 AS page, (position % 50 + 1)::INT AS place, count(*) OVER () AS total, request_id,
    coalesce(carrier, '') AS carrier, coalesce(airport, '') AS airport, year, coalesce(month, 0) AS month,
    coalesce(prediction, 0) AS prediction, risk_category, coalesce(model_version, '') AS model_version, logged_at
FROM listed
