WITH misses AS (
    SELECT year, delay_rate,
        least(0.6 * pair_lag1 + 0.3 * carrier_lag3_mean + 0.1 * airport_expanding_mean, 1) - delay_rate AS miss
    FROM ${lag_features}
    WHERE pair_lag1 IS NOT NULL
)
SELECT year, count(*) AS forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN count(DISTINCT delay_rate) > 1 THEN 1 - avg(miss * miss) / var_pop(delay_rate) END AS r2
FROM misses
GROUP BY year
