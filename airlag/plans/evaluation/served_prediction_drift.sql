WITH judged AS (
    SELECT coalesce(model_version, '') AS model_version, year, prediction, prediction >= 0.52 AS flagged,
        delay_rate > 0.2 AS bad
    FROM prediction_log LEFT JOIN ${silver_refresh} USING (carrier, airport, year, month)
    WHERE year IS NOT NULL AND prediction BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM judged WINDOW rising AS (PARTITION BY model_version, year, bad IS NULL ORDER BY prediction)
)
SELECT model_version, year, count(*) AS answers, count(bad) AS matched, count(*) FILTER (bad) AS positives,
    avg((flagged = bad)::INT) AS accuracy,
    if(matched > 0, coalesce(avg(bad::INT) FILTER (flagged), 0), NULL) AS precision,
    if(matched > 0, coalesce(avg(flagged::INT) FILTER (bad), 0), NULL) AS recall,
    (avg(middle_rank) FILTER (bad) - (positives + 1) / 2) / nullif(matched - positives, 0) AS roc_auc,
    round(roc_auc, 12) < 0.7 AS degraded
FROM ranked GROUP BY model_version, year
