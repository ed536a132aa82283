WITH carriers AS (
    SELECT carrier, avg(delay_rate) AS mean_delay_rate, sum(arr_flights)::BIGINT AS total_flights
    FROM ${silver_refresh}
    GROUP BY carrier
)
SELECT side,
    (row_number() OVER (PARTITION BY side ORDER BY direction * round(mean_delay_rate, 12), carrier))::INT AS place,
    carriers.*
FROM carriers, (VALUES ('best', 1), ('worst', -1)) AS sides(side, direction)
QUALIFY place <= 10
