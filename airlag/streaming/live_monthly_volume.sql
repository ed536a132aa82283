SELECT month, coalesce(strftime(try(make_date(2000, month, 1)), '%b'), month::VARCHAR) AS month_name,
    coalesce(sum(arr_flights), 0)::BIGINT AS total_flights, coalesce(sum(arr_del15), 0)::BIGINT AS delayed_flights,
    total_flights - delayed_flights AS on_time_flights
FROM (SELECT * REPLACE (coalesce(month, 0) AS month) FROM flights)
GROUP BY month
