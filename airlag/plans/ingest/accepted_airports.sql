WITH trimmed AS (
    SELECT * REPLACE (trim(latitude, ${white_space}) AS latitude, trim(longitude, ${white_space}) AS longitude)
    FROM airports_csv
),
typed AS (
    SELECT coalesce(COLUMNS(['airport_code', 'airport_full_name', 'city', 'state', 'country_code']), '') AS "\0",
        CASE WHEN regexp_full_match(latitude, ${number_pattern}) THEN latitude::DOUBLE END AS latitude,
        CASE WHEN regexp_full_match(longitude, ${number_pattern}) THEN longitude::DOUBLE END AS longitude,
        source_file
    FROM trimmed
)
SELECT * FROM typed
QUALIFY bool_and(coalesce(isfinite(latitude) AND isfinite(longitude), false)) OVER (PARTITION BY source_file)
