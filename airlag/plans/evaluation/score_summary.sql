-- ROC-AUC from the positives' mid-ranks; average precision as the mean precision at each positive.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(label) OVER falling AS precision_here
    FROM ${usable_scores}
    WINDOW rising AS (PARTITION BY run_id, split ORDER BY probability),
        falling AS (PARTITION BY run_id, split ORDER BY probability DESC)
)
SELECT run_id, split, count(*) AS n_samples, sum(label)::BIGINT AS positives, avg(label) AS positive_rate,
    (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(n_samples - positives, 0) AS roc_auc,
    CASE WHEN positives < n_samples THEN avg(precision_here) FILTER (label = 1) END AS pr_auc
FROM ranked
GROUP BY run_id, split
