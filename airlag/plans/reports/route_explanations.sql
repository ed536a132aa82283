SELECT carrier, origin_airport, year, month,
    (row_number() OVER (PARTITION BY carrier, origin_airport ORDER BY year, month))::INT AS place,
    predicted_delay_rate, risk_score, risk_category, COLUMNS('^top_feature')
FROM ${forecast_compaction}
