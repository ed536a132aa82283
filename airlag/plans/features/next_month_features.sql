WITH silver AS ${silver_refresh},
routes AS (SELECT carrier, airport FROM silver UNION SELECT carrier, airport FROM prediction_requests),
history AS (
    SELECT carrier, airport, list(delay_rate ORDER BY year DESC, month DESC) AS rates,
        sum(arr_flights) // count(*) AS volume
    FROM silver
    GROUP BY ALL
)
SELECT carrier, airport, coalesce(len(rates), 0)::INT AS history_months,
    coalesce(rates[1], 0) AS lag_1, coalesce(rates[2], 0) AS lag_2, coalesce(rates[3], 0) AS lag_3,
    coalesce(list_avg(rates[:3]), 0) AS rolling_3_mean, coalesce(list_avg(rates[:6]), 0) AS rolling_6_mean,
    coalesce(list_avg(rates), 0) AS expanding_mean, coalesce(volume, 100)::BIGINT AS arr_flights
FROM routes LEFT JOIN history USING (carrier, airport)
WHERE carrier IS NOT NULL AND airport IS NOT NULL
