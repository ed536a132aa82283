-- Each step carries the whole history forward, extended by one month of forecasts.
WITH RECURSIVE steps AS (
    SELECT 0 AS step, carrier, airport, year * 12 + month AS period, delay_rate AS rate
    FROM ${silver_refresh}
    WHERE year <= 2025
    UNION ALL
    (
        WITH known AS (SELECT * FROM steps WHERE step < 12),
        carriers AS (
            SELECT carrier, list_avg(list(rate ORDER BY period DESC)[:3]) AS recent
            FROM (SELECT carrier, period, avg(rate) AS rate FROM known GROUP BY ALL)
            GROUP BY carrier
        ),
        airports AS (
            SELECT airport, avg(rate) AS overall
            FROM (SELECT airport, period, avg(rate) AS rate FROM known GROUP BY ALL)
            GROUP BY airport
        )
        SELECT step + 1, carrier, airport, period, rate FROM known
        UNION ALL
        SELECT step + 1, carrier, airport, period + 1, least(greatest(0.6 * rate + 0.3 * recent + 0.1 * overall, 0), 1)
        FROM known JOIN carriers USING (carrier) JOIN airports USING (airport)
        WHERE period = 2026 * 12 + step
    )
)
SELECT carrier, airport, 2026 AS year, period - 2026 * 12 AS month, rate AS forecast_rate
FROM steps
WHERE step = 12 AND period > 2026 * 12
