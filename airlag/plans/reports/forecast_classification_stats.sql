WITH figures AS (
    SELECT risk_category AS category, count(*) AS forecasts,
        count(*) FILTER (predicted_delay_rate >= 0.47) AS above_cutoff,
        ((20000 * above_cutoff + forecasts) // nullif(2 * forecasts, 0)) / 100 AS above_cutoff_pct,
        avg(predicted_delay_rate) AS avg_probability, min(predicted_delay_rate) AS min_probability,
        max(predicted_delay_rate) AS max_probability, avg(risk_score) AS avg_risk_score,
        count(DISTINCT carrier) AS carriers, count(DISTINCT origin_airport) AS airports
    FROM ${forecast_compaction}
    WHERE year = 2026
    GROUP BY ROLLUP (risk_category)
)
SELECT if(category IS NULL, 0, coalesce(list_position(['critical', 'high', 'medium', 'low'], category), 5)) AS place,
    coalesce(category, 'all') AS risk_category, coalesce(COLUMNS(* EXCLUDE (category)), 0) AS "\0"
FROM figures
