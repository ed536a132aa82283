SELECT state.status, row_number() OVER (PARTITION BY state.status ORDER BY alerts.created_at DESC, id) AS place,
    count(*) OVER (PARTITION BY state.status) AS matching, id, alerts.alert_type, alerts.severity, title, message,
    carrier, airport, year, month, prediction, alerts.created_at, state.acknowledged_at
FROM alerts JOIN ${alert_state_merge} AS state USING (id)
