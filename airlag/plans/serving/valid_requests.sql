SELECT * FROM prediction_requests
WHERE carrier IS NOT NULL AND airport IS NOT NULL AND month BETWEEN 1 AND 12 AND year BETWEEN 2000 AND 2050
