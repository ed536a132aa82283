WITH reported AS (
    SELECT row_id, coalesce(arr_delay, 0) AS arr_delay,
        [coalesce(m, 0) FOR m IN [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]]
            AS causes
    FROM flights
),
rounded AS (
    SELECT row_id, arr_delay, list_sum(causes) = 0 AS used_fallback, [
            floor(arr_delay * share + 0.5)::BIGINT FOR share IN if(
                list_sum(causes) = 0, [0.30, 0.06, 0.26, 0.002, 0.378]::DOUBLE[], [m / list_sum(causes) FOR m IN causes]
            )
        ] AS parts
    FROM reported
),
settled AS (
    SELECT *, [
            (parts[i] - least(parts[i], greatest(list_sum(parts[i:]) - arr_delay, 0)))::BIGINT FOR i IN range(1, 6)
        ] AS kept
    FROM rounded
)
SELECT row_id, arr_delay, (kept[1] + greatest(arr_delay - list_sum(parts), 0))::BIGINT AS carrier_delay,
    kept[2] AS weather_delay, kept[3] AS nas_delay, kept[4] AS security_delay, kept[5] AS late_aircraft_delay,
    used_fallback
FROM settled
