WITH variables AS (
    SELECT row_number() OVER () AS example, year, month, month_sin, month_cos, is_summer, is_winter,
        is_holiday_season, arr_flights, log_arr_flights, COLUMNS('_(lag1|mean)$'), is_delayed,
        dense_rank() OVER (ORDER BY carrier) - 1 AS carrier_encoded,
        dense_rank() OVER (ORDER BY origin_airport) - 1 AS airport_encoded
    FROM ${gold_ml_features}
),
cells AS MATERIALIZED (
    FROM (FROM variables UNION ALL BY NAME SELECT 0 AS example)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (example))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b USING (example)
GROUP BY a.feature, b.feature
