WITH recent AS (
    SELECT *, year * 12 + month AS period FROM ${lag_features} WHERE year >= 2003
    QUALIFY period > min(period) OVER () + 3
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY period) AS number, (count(DISTINCT period) OVER ())::DOUBLE AS n FROM recent
)
SELECT carrier, airport AS origin_airport, year, month, period,
    CASE WHEN number <= floor(0.7 * n) THEN 'train' WHEN number <= floor(0.7 * n) + floor(0.2 * n) THEN 'val'
        ELSE 'test' END AS split,
    (delay_rate > 0.2)::INT AS is_delayed, sqrt(arr_flights) AS sample_weight, arr_flights,
    ln(arr_flights + 1) AS log_arr_flights, month_sin, month_cos, is_summer, is_winter, is_holiday_season,
    COLUMNS('_(lag1|mean)$')
FROM numbered JOIN ${calendar_features} USING (month)
