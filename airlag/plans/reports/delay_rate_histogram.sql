WITH span AS (
    SELECT list(x) AS rates, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM (SELECT least(delay_rate, 1) AS x FROM ${silver_refresh})
    HAVING count(*) > 0
),
binned AS (
    SELECT bin, lo, hi, [x FOR x IN rates IF least(49, floor(50 * (x - lo) / (hi - lo))) = bin] AS inside
    FROM span, range(50) AS bins(bin)
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    len(inside) AS records, len([x FOR x IN inside IF x > 0.2]) AS delayed_records
FROM binned
