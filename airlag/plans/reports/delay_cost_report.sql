WITH delayed AS (SELECT * FROM flights WHERE arr_delay > 0),
parties AS (
    SELECT 'carrier' AS kind, coalesce(carrier, '') AS code, coalesce(carrier_name, '') AS name,
        sum(arr_delay) AS minutes, sum(arr_del15) AS late, sum(arr_flights) AS arrivals
    FROM delayed GROUP BY ALL
    UNION ALL
    SELECT 'airport', coalesce(airport, ''), coalesce(airport_name, ''),
        sum(arr_delay), sum(arr_del15), sum(arr_flights)
    FROM delayed GROUP BY ALL
    UNION ALL
    SELECT 'all', '', '', sum(arr_delay), sum(arr_del15), sum(arr_flights) FROM delayed
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY minutes DESC, code, name))::INT AS place, code, name,
    coalesce(minutes, 0)::BIGINT AS delay_minutes, coalesce(late, 0)::BIGINT AS delayed_flights,
    coalesce(arrivals, 0)::BIGINT AS total_flights, delay_minutes * 100.76::DOUBLE AS delay_cost,
    if(late > 0, minutes / late, 0) AS avg_minutes_per_delayed
FROM parties
QUALIFY place <= 10
