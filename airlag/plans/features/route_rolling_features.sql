SELECT carrier, airport, year, month, delay_rate,
    lag(delay_rate, 1) OVER route AS lag_1,
    lag(delay_rate, 2) OVER route AS lag_2,
    lag(delay_rate, 3) OVER route AS lag_3,
    avg(delay_rate) OVER (route ROWS 2 PRECEDING) AS rolling_3_mean,
    avg(delay_rate) OVER (route ROWS 5 PRECEDING) AS rolling_6_mean,
    avg(delay_rate) OVER (route ROWS UNBOUNDED PRECEDING) AS expanding_mean,
    avg(delay_rate) OVER (route ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior_3_mean,
    avg(delay_rate) OVER (route ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS prior_6_mean
FROM ${silver_refresh}
WINDOW route AS (PARTITION BY carrier, airport ORDER BY year, month)
