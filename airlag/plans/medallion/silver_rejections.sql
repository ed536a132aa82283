WITH judged AS (
    SELECT row_id,
        CASE
            WHEN year IS NULL THEN 'no_year'
            WHEN coalesce(month, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN coalesce(carrier, '') = '' THEN 'no_carrier'
            WHEN coalesce(airport, '') = '' THEN 'no_airport'
            WHEN coalesce(arr_flights, 0) <= 0 THEN 'no_flights'
            WHEN row_id IN (SELECT bronze_id FROM ${silver_refresh}) THEN 'kept'
            ELSE 'superseded'
        END AS outcome
    FROM flights
)
SELECT outcome, count(row_id) AS records, count(row_id) / greatest((SELECT count(*) FROM judged), 1) AS share
FROM unnest(['no_year', 'bad_month', 'no_carrier', 'no_airport', 'no_flights', 'superseded', 'kept']) AS o(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
