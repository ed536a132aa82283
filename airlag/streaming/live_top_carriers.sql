WITH busiest AS (
    SELECT carrier, coalesce(sum(arr_flights), 0)::BIGINT AS total_flights,
        coalesce(sum(arr_del15), 0)::BIGINT AS delayed_flights,
        delayed_flights / greatest(total_flights, 1) AS delay_rate,
        (row_number() OVER (ORDER BY total_flights DESC, carrier))::INT AS volume_place
    FROM (SELECT * REPLACE (coalesce(carrier, '') AS carrier) FROM flights)
    GROUP BY carrier
    QUALIFY volume_place <= 10
)
SELECT *, (row_number() OVER (ORDER BY delay_rate, carrier))::INT AS rate_place,
    CASE WHEN delay_rate > 0.20 THEN 'red' WHEN delay_rate > 0.15 THEN 'amber' ELSE 'green' END AS band
FROM busiest
