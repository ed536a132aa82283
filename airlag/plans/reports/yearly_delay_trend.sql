SELECT year, count(*) AS records, avg(delay_rate) AS mean_delay_rate, avg((delay_rate > 0.2)::INT) AS delayed_share
FROM ${silver_refresh}
GROUP BY year
