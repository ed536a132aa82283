SELECT carrier, airport AS origin_airport, year, month,
    (('0x' || md5(carrier)[:8])::BIGINT % 100000)::INT AS carrier_id,
    (('0x' || md5(airport)[:8])::BIGINT % 100000)::INT AS airport_id,
    delay_rate, (delay_rate > 0.2)::INT AS is_delayed, arr_flights, arr_del15, ln(arr_flights + 1) AS log_arr_flights,
    coalesce(COLUMNS('^.*_(lag1|mean)$'), delay_rate) AS "\0",
    month_sin, month_cos, is_summer, is_winter, is_holiday_season, 'v3' AS feature_version
FROM ${lag_features} JOIN ${calendar_features} USING (month)
