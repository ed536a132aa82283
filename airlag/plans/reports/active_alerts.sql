SELECT alert_type, severity, (row_number() OVER (alike ORDER BY created_at DESC, id))::INT AS place,
    count(*) OVER alike AS matching, id, title, message, carrier, airport, year, month, prediction, created_at
FROM alerts
WHERE id IN (SELECT id FROM ${alert_state_merge} WHERE status = 'active')
WINDOW alike AS (PARTITION BY alert_type, severity)
QUALIFY place <= 5
