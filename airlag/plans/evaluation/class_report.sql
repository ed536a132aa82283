WITH counts AS (
    SELECT run_id, split, class::INT AS class, count(*) AS examples,
        count(*) FILTER (label = class AND probability < 0.52) AS predicted_0,
        count(*) FILTER (label = class AND probability >= 0.52) AS predicted_1,
        count(*) FILTER ((probability >= 0.52)::INT = class) AS called,
        count(*) FILTER ((probability >= 0.52)::INT = class AND label = class) AS hits
    FROM ${usable_scores}, range(2) AS classes(class)
    GROUP BY run_id, split, class
)
SELECT run_id, split, class AS label, predicted_0 + predicted_1 AS support, predicted_0, predicted_1,
    100 * predicted_0 / examples AS predicted_0_pct, 100 * predicted_1 / examples AS predicted_1_pct,
    hits / greatest(called, 1) AS precision, hits / greatest(support, 1) AS recall,
    2 * hits / greatest(called + support, 1) AS f1
FROM counts
