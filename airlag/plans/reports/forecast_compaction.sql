SELECT *, count(*) OVER route_month AS versions
FROM ml_predictions AS forecast
WINDOW route_month AS (PARTITION BY carrier, origin_airport, year, month)
QUALIFY row_number() OVER (route_month ORDER BY created_at DESC, forecast DESC) = 1
