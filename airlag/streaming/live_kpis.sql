SELECT count(*) AS records, coalesce(sum(arr_flights), 0)::BIGINT AS total_flights,
    coalesce(sum(arr_del15), 0)::BIGINT AS delayed_flights,
    if(total_flights = 0, 0, delayed_flights / total_flights) AS delay_rate,
    count(DISTINCT carrier) AS carriers, count(DISTINCT airport) AS airports,
    CASE WHEN delay_rate < 0.15 THEN 'green' WHEN delay_rate < 0.25 THEN 'amber' ELSE 'red' END AS band
FROM flights
