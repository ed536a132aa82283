SELECT if(grouping(year) = 1, 'all', coalesce(year::VARCHAR, 'unknown')) AS scope, count(*) AS records,
    min(year) AS min_year, max(year) AS max_year,
    coalesce(sum(arr_flights), 0)::BIGINT AS total_flights,
    coalesce(sum(arr_del15), 0)::BIGINT AS total_delayed,
    coalesce(sum(arr_cancelled), 0)::BIGINT AS total_cancelled,
    ((20000 * total_delayed + total_flights) // nullif(2 * total_flights, 0)) / 100 AS delay_pct,
    ((20000 * total_cancelled + total_flights) // nullif(2 * total_flights, 0)) / 100 AS cancel_pct
FROM flights
GROUP BY ROLLUP (year)
