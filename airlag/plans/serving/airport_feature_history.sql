SELECT origin_airport AS airport,
    (row_number() OVER (PARTITION BY origin_airport ORDER BY year, month, carrier))::INT AS place,
    carrier, year, month, arr_flights, delay_rate, pair_lag1, airport_lag1, carrier_lag1
FROM ${gold_ml_features}
QUALIFY place <= 1000
