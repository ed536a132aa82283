WITH store AS (
    SELECT carrier, origin_airport AS airport, year AS stored_year, month AS stored_month, arr_flights,
        COLUMNS('_(lag1|mean)$')
    FROM ${gold_ml_features}
),
chosen AS (
    SELECT *, stored_year = year AND stored_month = month AS is_exact
    FROM ${valid_requests} LEFT JOIN store USING (carrier, airport)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY is_exact DESC, stored_year DESC, stored_month DESC) = 1
)
SELECT request_id, carrier, airport, year, month,
    CASE WHEN is_exact THEN 'exact_match' WHEN NOT is_exact THEN 'fallback_latest' ELSE 'defaults' END AS lookup_method,
    CASE WHEN NOT is_exact THEN stored_year || '/' || stored_month END AS fallback_source,
    month_sin, month_cos, is_summer, is_winter, is_holiday_season,
    coalesce(arr_flights, 500) AS arr_flights, ln(coalesce(arr_flights, 500) + 1) AS log_arr_flights,
    coalesce(COLUMNS('^.*_(lag1|mean)$'), 0.2) AS "\0"
FROM chosen JOIN ${calendar_features} USING (month)
