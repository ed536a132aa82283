WITH silver AS (SELECT *, year * 12 + month AS period FROM ${silver_refresh})
SELECT s.carrier, s.airport, s.year, s.month, s.arr_delay AS total_delay_minutes,
    s.arr_delay / s.arr_flights AS avg_delay_per_flight,
    if(s.arr_del15 > 0, s.arr_delay / s.arr_del15, 0) AS avg_delay_per_delayed,
    s.delay_rate - m.delay_rate AS delay_rate_mom_change, s.arr_flights - m.arr_flights AS flights_mom_change,
    s.delay_rate - y.delay_rate AS delay_rate_yoy_change, s.arr_flights - y.arr_flights AS flights_yoy_change
FROM silver AS s
LEFT JOIN silver AS m ON m.carrier = s.carrier AND m.airport = s.airport AND m.period = s.period - 1
LEFT JOIN silver AS y ON y.carrier = s.carrier AND y.airport = s.airport AND y.period = s.period - 12
