WITH sweep AS (SELECT * EXCLUDE (alerts) FROM ${threshold_sweep}),
chosen AS (
    SELECT run_id, if(max(recall) >= 0.9, 'min_missed_with_recall_constraint', 'fallback_max_recall') AS policy,
        coalesce(max(cutoff_pct) FILTER (recall >= 0.9), first(cutoff_pct ORDER BY recall DESC, cutoff_pct))
            AS cutoff_pct
    FROM sweep
    WHERE split = 'val'
    GROUP BY run_id
),
val AS (
    SELECT run_id, cutoff_pct, COLUMNS(* EXCLUDE (run_id, split, cutoff_pct)) AS "val_\0"
    FROM sweep WHERE split = 'val'
),
test AS (
    SELECT run_id, cutoff_pct, COLUMNS(* EXCLUDE (run_id, split, cutoff_pct)) AS "test_\0"
    FROM sweep WHERE split = 'test'
)
SELECT run_id, policy, cutoff_pct / 100 AS cutoff, COLUMNS('^(val|test)_')
FROM chosen JOIN val USING (run_id, cutoff_pct) LEFT JOIN test USING (run_id, cutoff_pct)
