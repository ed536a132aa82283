SELECT kind, code, row_number() OVER (PARTITION BY kind ORDER BY code) AS place
FROM (
    SELECT 'carrier' AS kind, carrier AS code FROM ml_predictions
    UNION
    SELECT 'airport', origin_airport FROM ml_predictions
)
