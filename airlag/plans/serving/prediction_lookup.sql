WITH lookups AS (
    SELECT DISTINCT call_id, target_id, EXISTS (
            SELECT 1 FROM api_calls AS d
            WHERE d.call_type = 'delete_prediction' AND d.target_id = c.target_id AND d.called_at < c.called_at
        ) AS deleted
    FROM api_calls AS c
    WHERE call_type = 'get_prediction'
)
SELECT call_id, target_id, request_id IS NOT NULL AS found, carrier, airport, year, month, prediction, risk_category,
    model_version, logged_at
FROM lookups LEFT JOIN prediction_log ON request_id = CASE WHEN NOT deleted THEN target_id END
