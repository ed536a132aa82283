SELECT month, count(*) AS forecasts, avg(predicted_delay_rate) AS avg_predicted_delay,
    avg(risk_score) AS avg_risk_score, sum(arr_flights)::BIGINT AS total_flights,
    count(*) FILTER (risk_category = 'critical') AS n_critical, count(*) FILTER (risk_category = 'high') AS n_high,
    count(*) FILTER (risk_category = 'medium') AS n_medium, count(*) FILTER (risk_category = 'low') AS n_low
FROM ${forecast_compaction}
WHERE year = 2026
GROUP BY month
