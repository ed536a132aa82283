SELECT DISTINCT run_id, split, probability AS threshold,
    (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
    tp / nullif(sum(label) OVER whole, 0) AS tpr, fp / nullif(sum(1 - label) OVER whole, 0) AS fpr,
    tp / (tp + fp) AS precision
FROM ${usable_scores}
WINDOW whole AS (PARTITION BY run_id, split), above AS (PARTITION BY run_id, split ORDER BY probability DESC)
