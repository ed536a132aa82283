WITH called AS (
    SELECT target_id AS id, count(DISTINCT call_id) AS calls,
        last(if(call_type = 'resolve_alert', 'resolved', 'acknowledged') ORDER BY called_at, call_id) AS new_status,
        min(called_at) FILTER (call_type = 'acknowledge_alert') AS first_acknowledged,
        min(called_at) FILTER (call_type = 'resolve_alert') AS resolved_at
    FROM api_calls
    WHERE call_type IN ('acknowledge_alert', 'resolve_alert')
    GROUP BY target_id
)
SELECT id, alert_type, severity, coalesce(new_status, status) AS status, created_at,
    coalesce(acknowledged_at, first_acknowledged) AS acknowledged_at, resolved_at, coalesce(calls, 0) AS calls
FROM alerts LEFT JOIN called USING (id)
