WITH silver AS ${silver_refresh},
boxes AS (SELECT month, quantile_cont(delay_rate, [0.25, 0.5, 0.75]) AS q FROM silver GROUP BY month),
fenced AS (
    SELECT *, delay_rate BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-12 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-12 AS inside
    FROM silver JOIN boxes USING (month)
)
SELECT month, count(*) AS records, avg(delay_rate) AS mean_delay_rate, avg(delay_rate) >= 0.2 AS high_delay,
    q[1] AS q25, q[2] AS median, q[3] AS q75, min(delay_rate) FILTER (inside) AS whisker_low,
    max(delay_rate) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY month, q
