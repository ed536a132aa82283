WITH silver AS ${silver_refresh},
carriers AS (
    SELECT carrier, year, month, sum(arr_del15) / sum(arr_flights) AS carrier_delay_rate,
        (rank() OVER (PARTITION BY year, month ORDER BY carrier_delay_rate))::INT AS carrier_rank_by_delay
    FROM silver GROUP BY carrier, year, month
),
airports AS (
    SELECT airport, year, month, sum(arr_del15) / sum(arr_flights) AS airport_delay_rate,
        (rank() OVER (PARTITION BY year, month ORDER BY airport_delay_rate))::INT AS airport_rank_by_delay
    FROM silver GROUP BY airport, year, month
)
SELECT carrier, airport, year, month, carrier_delay_rate, carrier_rank_by_delay, airport_delay_rate,
    airport_rank_by_delay
FROM silver JOIN carriers USING (carrier, year, month) JOIN airports USING (airport, year, month)
