WITH runs AS (
    SELECT *, try_strptime(regexp_extract(run_id, '^\d{8}_\d{6}') || '+00', '%Y%m%d_%H%M%S%z') AS trained_at
    FROM ${run_comparison}
),
sizes AS (
    SELECT run_id, count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'val') AS val,
        count(*) FILTER (split = 'test') AS test
    FROM ${usable_scores} GROUP BY run_id
)
SELECT run_id, backend, trained_at,
    (row_number() OVER (ORDER BY trained_at DESC NULLS LAST, run_id DESC))::INT AS place,
    place = 1 AND trained_at IS NOT NULL AS is_latest,
    coalesce(train, 0) AS train_rows, coalesce(val, 0) AS val_rows, coalesce(test, 0) AS test_rows,
    val_roc_auc, val_pr_auc, test_roc_auc, test_pr_auc, policy, cutoff, test_recall, test_precision, test_f1
FROM runs LEFT JOIN sizes USING (run_id) LEFT JOIN ${recall_cutoff} USING (run_id)
