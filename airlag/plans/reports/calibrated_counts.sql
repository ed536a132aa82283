WITH counts AS (SELECT row_id, coalesce(COLUMNS('^arr_.*'), 0) AS "\0" FROM flights)
SELECT row_id, greatest(arr_flights, 1) AS projected_flights,
    floor(projected_flights * least(0.95, if(arr_flights = 0, 0, arr_del15 / arr_flights) * 1.085) + 0.5)::BIGINT
        AS projected_delayed,
    floor(projected_flights * least(0.20, if(arr_flights = 0, 0, arr_cancelled / arr_flights)) + 0.5)::BIGINT
        AS projected_cancelled,
    floor(projected_flights * least(0.05, if(arr_flights = 0, 0, arr_diverted / arr_flights) * 1.19) + 0.5)::BIGINT
        AS projected_diverted,
    floor(projected_delayed * if(arr_delay = 0 OR arr_del15 = 0, 55, arr_delay / arr_del15) + 0.5)::BIGINT
        AS projected_minutes
FROM counts
