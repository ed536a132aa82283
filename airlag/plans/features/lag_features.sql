-- Silver with the nine lag features, which are null where a series has no earlier month.
WITH silver AS ${silver_refresh},
airports AS (
    SELECT airport, year, month, lag(rate) OVER series AS airport_lag1,
        avg(rate) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS airport_lag3_mean,
        avg(rate) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS airport_expanding_mean
    FROM (SELECT airport, year, month, avg(delay_rate) AS rate FROM silver GROUP BY ALL)
    WINDOW series AS (PARTITION BY airport ORDER BY year, month)
),
carriers AS (
    SELECT carrier, year, month, lag(rate) OVER series AS carrier_lag1,
        avg(rate) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS carrier_lag3_mean,
        avg(rate) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carrier_expanding_mean
    FROM (SELECT carrier, year, month, avg(delay_rate) AS rate FROM silver GROUP BY ALL)
    WINDOW series AS (PARTITION BY carrier ORDER BY year, month)
),
pairs AS (
    SELECT *, lag(delay_rate) OVER series AS pair_lag1,
        avg(delay_rate) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pair_lag3_mean,
        avg(delay_rate) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pair_expanding_mean
    FROM silver
    WINDOW series AS (PARTITION BY carrier, airport ORDER BY year, month)
)
SELECT * FROM pairs JOIN airports USING (airport, year, month) JOIN carriers USING (carrier, year, month)
