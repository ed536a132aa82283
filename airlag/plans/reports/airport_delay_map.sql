WITH positions AS (
    SELECT DISTINCT ON (airport_code) * FROM ${accepted_airports} ORDER BY latitude, longitude, city, state
),
totals AS (
    SELECT airport, year, sum(arr_flights)::BIGINT AS total_flights, sum(arr_del15)::BIGINT AS delayed_flights
    FROM ${silver_refresh}
    GROUP BY ALL
)
SELECT totals.*, delayed_flights / total_flights AS delay_rate, airport_code IS NOT NULL AS located, city, state,
    latitude, longitude
FROM totals LEFT JOIN positions ON airport_code = airport
