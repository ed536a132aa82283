WITH scored AS (
    SELECT carrier, origin_airport, year, month, predicted_delay_rate AS probability,
        (probability >= 0.2)::INT AS prediction, floor(1000 * probability + 0.5) / 10 AS risk_score
    FROM ${forecast_compaction}
    WHERE year = 2026
)
SELECT *,
    CASE WHEN risk_score < 50 THEN 'low' WHEN risk_score < 70 THEN 'medium' WHEN risk_score < 85 THEN 'high'
        ELSE 'critical' END AS alert_level,
    row_number() OVER (PARTITION BY month ORDER BY prediction DESC, probability DESC, carrier, origin_airport) AS place
FROM scored
