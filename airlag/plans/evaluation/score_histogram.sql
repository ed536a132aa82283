WITH spans AS (
    SELECT run_id, split, label, list(probability) AS scores,
        if(min(probability) = max(probability), 0.5, 0) AS margin,
        min(probability) - margin AS lo, max(probability) + margin AS hi
    FROM ${usable_scores}
    GROUP BY run_id, split, label
)
SELECT run_id, split, label, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    len([p FOR p IN scores IF least(49, floor(50 * (p - lo) / (hi - lo))) = bin]) AS examples
FROM spans, range(50) AS bins(bin)
