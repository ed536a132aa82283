-- The route-months of a file delivery that the alert model learns from.
SELECT DISTINCT ON (carrier, airport, year, month) carrier, airport, year, month, arr_flights, arr_del15,
    arr_del15 / arr_flights AS delay_rate
FROM ${coerced_history}
WHERE year BETWEEN 2003 AND 2025 AND month BETWEEN 1 AND 12 AND carrier <> '' AND airport <> '' AND arr_flights > 0
ORDER BY year, month, arr_flights DESC, arr_del15 DESC
