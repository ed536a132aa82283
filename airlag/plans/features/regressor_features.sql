WITH silver AS (SELECT * FROM ${silver_refresh} WHERE year BETWEEN 2010 AND 2022),
means AS (
    SELECT carrier, airport, year, month, avg(delay_rate) AS rate
    FROM silver
    GROUP BY year, month, GROUPING SETS ((carrier, airport), (carrier), (airport))
),
lags AS (
    SELECT *, lag(rate, 1, 0) OVER series AS lag1, lag(rate, 2, 0) OVER series AS lag2,
        lag(rate, 3, 0) OVER series AS lag3,
        coalesce(avg(rate) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS mean3,
        coalesce(avg(rate) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS mean6
    FROM means
    WINDOW series AS (PARTITION BY carrier, airport ORDER BY year, month)
)
SELECT p.carrier, p.airport, p.year, p.month, if(p.year <= 2018, 'train', 'test') AS split, p.rate AS delay_rate,
    p.lag1 AS pair_lag1, p.lag2 AS pair_lag2, p.lag3 AS pair_lag3, c.lag1 AS carrier_lag1,
    a.lag1 AS airport_lag1, a.lag2 AS airport_lag2, a.lag3 AS airport_lag3,
    c.mean3 AS carrier_rolling_3m, c.mean6 AS carrier_rolling_6m,
    a.mean3 AS airport_rolling_3m, a.mean6 AS airport_rolling_6m, is_summer, is_winter, is_holiday_season
FROM lags AS p
JOIN lags AS c ON c.airport IS NULL AND c.carrier = p.carrier AND c.year = p.year AND c.month = p.month
JOIN lags AS a ON a.carrier IS NULL AND a.airport = p.airport AND a.year = p.year AND a.month = p.month
JOIN ${calendar_features} AS calendar ON calendar.month = p.month
