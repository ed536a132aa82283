SELECT carrier, airport, year(flight_date)::INT AS year, month(flight_date)::INT AS month,
    sum(coalesce(arr_flights, 0))::BIGINT AS arr_flights, sum(coalesce(arr_del15, 0))::BIGINT AS arr_del15,
    count(DISTINCT flight_date)::INT AS days
FROM daily_flights
WHERE flight_date IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
GROUP BY ALL
