WITH scores AS ${usable_scores},
best AS (
    SELECT run_id, k / 100 AS cutoff, avg(((probability >= k / 100) = (label = 1))::INT) AS val_accuracy
    FROM scores, range(10, 90) AS grid(k)
    WHERE split = 'val'
    GROUP BY run_id, k
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC, k) = 1
),
tested AS (
    SELECT run_id, cutoff, val_accuracy,
        count(*) FILTER (label = 1 AND probability >= cutoff) AS tp,
        count(*) FILTER (label = 0 AND probability < cutoff) AS tn,
        count(*) FILTER (label = 0 AND probability >= cutoff) AS fp,
        count(*) FILTER (label = 1 AND probability < cutoff) AS fn
    FROM best LEFT JOIN (SELECT * FROM scores WHERE split = 'test') USING (run_id)
    GROUP BY run_id, cutoff, val_accuracy
)
SELECT *, (tp + tn) / greatest(tp + tn + fp + fn, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall, tn / greatest(tn + fp, 1) AS specificity,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (recall + specificity) / 2 AS balanced_accuracy
FROM tested
