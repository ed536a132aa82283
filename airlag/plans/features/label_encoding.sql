SELECT kind, code, row_number() OVER (PARTITION BY kind ORDER BY code) - 1 AS encoded
FROM (SELECT 'carrier' AS kind, carrier AS code FROM flights UNION SELECT 'airport', airport FROM flights)
WHERE code IS NOT NULL
