WITH summary AS ${score_summary}
SELECT runs.run_id,
    CASE WHEN regexp_matches(runs.run_id, '_.*_') THEN regexp_replace(runs.run_id, '^[^_]*_[^_]*_', '') END AS backend,
    runs.run_id = max(runs.run_id) OVER () AS is_latest,
    if(v.roc_auc + v.pr_auc + t.roc_auc + t.pr_auc IS NULL, 'error', 'ok') AS status,
    v.roc_auc AS val_roc_auc, v.pr_auc AS val_pr_auc, t.roc_auc AS test_roc_auc, t.pr_auc AS test_pr_auc
FROM (SELECT DISTINCT run_id FROM model_scores) AS runs
LEFT JOIN summary AS v ON v.run_id = runs.run_id AND v.split = 'val'
LEFT JOIN summary AS t ON t.run_id = runs.run_id AND t.split = 'test'
