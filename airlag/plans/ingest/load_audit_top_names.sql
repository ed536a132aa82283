WITH names AS (
    SELECT 'airport' AS kind, coalesce(airport, '') AS code, coalesce(airport_name, '') AS name FROM flights
    UNION ALL
    SELECT 'carrier', coalesce(carrier, ''), coalesce(carrier_name, '') FROM flights
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, code, name))::INT AS place, code, name,
    count(*) AS records
FROM names
GROUP BY kind, code, name
QUALIFY place <= 10
