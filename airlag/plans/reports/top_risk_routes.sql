SELECT year, month,
    (row_number() OVER (PARTITION BY year, month ORDER BY risk_score DESC, carrier, origin_airport))::INT AS place,
    carrier, origin_airport, risk_score, predicted_delay_rate, risk_category
FROM ${forecast_compaction}
QUALIFY place <= 20
