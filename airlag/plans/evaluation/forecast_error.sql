WITH final AS (
    SELECT model_version, carrier, origin_airport AS airport, year, month,
        first(predicted_delay_rate ORDER BY created_at DESC, predicted_delay_rate DESC) AS predicted
    FROM ml_predictions
    GROUP BY ALL
),
errors AS (
    SELECT model_version, year, delay_rate, predicted - delay_rate AS miss,
        delay_rate - avg(delay_rate) OVER (PARTITION BY model_version, year) AS deviation
    FROM final LEFT JOIN ${silver_refresh} USING (carrier, airport, year, month)
)
SELECT model_version, year, count(*) AS forecasts, count(miss) AS matched, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN count(DISTINCT delay_rate) > 1 THEN 1 - sum(miss * miss) / sum(deviation * deviation) END AS r2
FROM errors
GROUP BY model_version, year
