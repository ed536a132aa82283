SELECT count(*) AS total_predictions,
    count(*) FILTER (risk_category = 'critical') AS critical_risk_routes,
    count(*) FILTER (risk_category = 'high') AS high_risk_routes,
    count(*) FILTER (risk_category = 'medium') AS medium_risk_routes,
    count(*) FILTER (risk_category = 'low') AS low_risk_routes,
    count(DISTINCT carrier) AS carriers_analyzed, count(DISTINCT origin_airport) AS airports_analyzed,
    coalesce(avg(predicted_delay_rate), 0) AS avg_predicted_delay, coalesce(avg(risk_score), 0) AS avg_risk_score,
    100 * high_risk_routes / greatest(count(*), 1) AS high_risk_percentage,
    100 * critical_risk_routes / greatest(count(*), 1) AS critical_risk_percentage
FROM ${forecast_compaction}
