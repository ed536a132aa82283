SELECT carrier, airport, year, month, delay_rate,
    lag(delay_rate) OVER pairs AS pair_lag1,
    avg(delay_rate) OVER (pairs ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pair_lag3_mean,
    avg(delay_rate) OVER (pairs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pair_expanding_mean,
    lag(delay_rate) OVER airports AS airport_lag1,
    avg(delay_rate) OVER (airports ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS airport_lag3_mean,
    avg(delay_rate) OVER (airports ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS airport_expanding_mean,
    lag(delay_rate) OVER carriers AS carrier_lag1,
    avg(delay_rate) OVER (carriers ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS carrier_lag3_mean,
    avg(delay_rate) OVER (carriers ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carrier_expanding_mean
FROM ${silver_refresh}
WINDOW pairs AS (PARTITION BY carrier, airport ORDER BY year, month),
    airports AS (PARTITION BY airport ORDER BY carrier, year, month),
    carriers AS (PARTITION BY carrier ORDER BY airport, year, month)
