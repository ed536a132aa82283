WITH numbered AS (
    SELECT year, delay_rate, dense_rank() OVER (ORDER BY year, month) AS number,
        (count(DISTINCT year * 12 + month) OVER ())::DOUBLE AS n
    FROM ${silver_refresh}
    WHERE year >= 2003
),
years AS (
    SELECT CASE WHEN number <= floor(0.7 * n) THEN 'train' WHEN number <= floor(0.7 * n) + floor(0.2 * n) THEN 'val'
            ELSE 'test' END AS split,
        year, count(*) AS records, count(*) FILTER (delay_rate > 0.2) AS positives
    FROM numbered
    GROUP BY ALL
)
SELECT *, positives / records AS positive_rate, (sum(records) OVER (PARTITION BY split))::BIGINT AS split_records,
    split_records / sum(records) OVER () AS split_share,
    sum(positives) OVER (PARTITION BY split) / split_records AS split_positive_rate
FROM years
