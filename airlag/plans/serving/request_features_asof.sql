SELECT request_id, g.year AS source_year, g.month AS source_month,
    (r.year - g.year) * 12 + r.month - g.month AS months_behind, delay_rate, arr_flights, COLUMNS('_(lag1|mean)$')
FROM ${valid_requests} AS r
ASOF LEFT JOIN ${gold_ml_features} AS g
    ON r.carrier = g.carrier AND r.airport = g.origin_airport AND r.year * 12 + r.month > g.year * 12 + g.month
