WITH counts AS (
    SELECT run_id, split, k::INT AS cutoff_pct,
        count(*) FILTER (label = 1 AND probability > k / 100) AS tp,
        count(*) FILTER (label = 0 AND probability <= k / 100) AS tn,
        count(*) FILTER (label = 0 AND probability > k / 100) AS fp,
        count(*) FILTER (label = 1 AND probability <= k / 100) AS fn
    FROM ${usable_scores}, range(1, 61) AS grid(k)
    GROUP BY run_id, split, k
)
SELECT run_id, split, cutoff_pct, tp + fp AS alerts, (tp + fp) / (tp + tn + fp + fn) AS alert_rate,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (recall + tn / greatest(tn + fp, 1)) / 2 AS balanced_accuracy
FROM counts
