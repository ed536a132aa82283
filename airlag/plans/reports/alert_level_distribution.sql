SELECT month, alert_level, count(*) AS forecasts, avg(probability) AS avg_probability,
    avg(risk_score) AS avg_risk_score
FROM ${alert_report}
GROUP BY month, alert_level
