SELECT 'bronze' AS layer, count(*) AS row_count, min(year) AS min_year, max(year) AS max_year,
    count(DISTINCT carrier) AS carriers, count(DISTINCT airport) AS airports,
    coalesce(sum(arr_flights), 0)::BIGINT AS total_flights,
    NULL::DOUBLE AS avg_delay_rate, NULL::DOUBLE AS max_delay_rate, NULL::BIGINT AS delayed_rows
FROM flights
UNION ALL
SELECT unnest(['silver', 'gold_bi', 'gold_ml']), count(*), min(year), max(year), count(DISTINCT carrier),
    count(DISTINCT airport), coalesce(sum(arr_flights), 0)::BIGINT, avg(delay_rate), max(delay_rate),
    count(*) FILTER (delay_rate > 0.2)
FROM ${silver_refresh}
