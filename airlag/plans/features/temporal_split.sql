WITH months AS (
    SELECT year, month, year * 12 + month AS period, count(*) AS records,
        row_number() OVER (ORDER BY year, month) AS number, (count(*) OVER ())::DOUBLE AS n
    FROM ${silver_refresh}
    GROUP BY year, month
)
SELECT year, month, period, records,
    CASE WHEN number <= floor(0.7 * n) THEN 'train' WHEN number <= floor(0.7 * n) + floor(0.2 * n) THEN 'val'
        ELSE 'test' END AS plain_split,
    CASE
        WHEN n < 10 THEN NULL
        WHEN number <= floor(0.7 * n) THEN 'train'
        WHEN number <= least(n - 1, greatest(floor(0.7 * n) + 1, floor((0.7::DOUBLE + 0.2::DOUBLE) * n))) THEN 'val'
        ELSE 'test'
    END AS guarded_split
FROM months
