WITH silver AS (
    SELECT * FROM (
        SELECT *, 'landed' AS source FROM ${silver_refresh}
        UNION ALL BY NAME SELECT *, 'stream' AS source FROM ${stream_silver_upsert}
    )
    QUALIFY row_number() OVER (PARTITION BY carrier, airport, year, month ORDER BY source = 'stream' DESC) = 1
),
series AS (
    SELECT carrier, airport, year, month, avg(delay_rate) AS rate
    FROM silver GROUP BY year, month, GROUPING SETS ((carrier, airport), (carrier), (airport))
),
lags AS (
    SELECT *, lag(rate) OVER months AS previous,
        avg(rate) OVER (months ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent,
        avg(rate) OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overall
    FROM series WINDOW months AS (PARTITION BY carrier, airport ORDER BY year, month)
)
SELECT s.carrier, s.airport, s.year, s.month, source, arr_flights AS total_flights, arr_del15 AS delayed_flights,
    delay_rate, arr_cancelled / arr_flights AS cancel_rate, arr_diverted / arr_flights AS divert_rate,
    (delay_rate > 0.2)::INT AS is_delayed,
    coalesce(p.previous, delay_rate) AS pair_lag1, coalesce(p.recent, delay_rate) AS pair_lag3_mean,
    coalesce(p.overall, delay_rate) AS pair_expanding_mean,
    coalesce(a.previous, delay_rate) AS airport_lag1, coalesce(a.recent, delay_rate) AS airport_lag3_mean,
    coalesce(a.overall, delay_rate) AS airport_expanding_mean,
    coalesce(c.previous, delay_rate) AS carrier_lag1, coalesce(c.recent, delay_rate) AS carrier_lag3_mean,
    coalesce(c.overall, delay_rate) AS carrier_expanding_mean
FROM silver AS s
JOIN lags AS p ON (p.carrier, p.airport, p.year, p.month) = (s.carrier, s.airport, s.year, s.month)
JOIN lags AS a ON a.carrier IS NULL AND (a.airport, a.year, a.month) = (s.airport, s.year, s.month)
JOIN lags AS c ON c.airport IS NULL AND (c.carrier, c.year, c.month) = (s.carrier, s.year, s.month)
