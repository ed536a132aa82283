SELECT carrier, carrier_name, airport, airport_name, year, month, arr_flights AS total_flights,
    arr_del15 AS delayed_flights, delay_rate, 1 - delay_rate AS on_time_rate,
    if(arr_del15 > 0, COLUMNS('^(.*)_ct$') / arr_del15, 0) AS "\1_delay_pct",
    arr_cancelled AS cancelled_flights, arr_diverted AS diverted_flights,
    arr_cancelled / arr_flights AS cancel_rate, arr_diverted / arr_flights AS divert_rate
FROM ${silver_refresh}
