SELECT count(*) AS total, count(*) FILTER (status = 'active') AS active,
    count(*) FILTER (status = 'acknowledged') AS acknowledged, count(*) FILTER (status = 'resolved') AS resolved,
    coalesce(histogram(severity), MAP {})::MAP(VARCHAR, BIGINT) AS by_severity,
    coalesce(histogram(alert_type), MAP {})::MAP(VARCHAR, BIGINT) AS by_type
FROM ${alert_state_merge}
