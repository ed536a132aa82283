SELECT (row_number() OVER (ORDER BY year, month, carrier, origin_airport))::INT AS place, carrier, origin_airport,
    year, month, predicted_delay_rate, risk_score, risk_category, arr_flights, model_version, confidence
FROM ${forecast_compaction}
WHERE carrier = 'Q7X' AND month = 7
QUALIFY place <= 5000
