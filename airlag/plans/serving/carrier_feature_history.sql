SELECT carrier, (row_number() OVER (PARTITION BY carrier ORDER BY year, month, origin_airport))::INT AS place,
    origin_airport AS airport, year, month, arr_flights, delay_rate, pair_lag1, airport_lag1, carrier_lag1
FROM ${gold_ml_features}
QUALIFY place <= 1000
