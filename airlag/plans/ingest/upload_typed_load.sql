WITH picked AS (
    SELECT upload_id, line_no, ${white_space} AS blanks, ${number_pattern} AS pattern,
        [cells[list_position(column_names, name)] FOR name IN ['carrier', 'airport']] AS codes,
        [cells[list_position(column_names, name)] FOR name IN ['year', 'month', 'arr_flights', 'arr_del15']] AS texts
    FROM ${upload_cells} JOIN ${upload_header_check} USING (upload_id)
    WHERE accepted AND line_no <> 1
),
parsed AS (
    SELECT *, [
            CASE WHEN regexp_full_match(cell, pattern) AND isfinite(try_cast(cell AS DOUBLE)) THEN cell::DOUBLE END
            FOR cell IN [trim(text, blanks) FOR text IN texts]
        ] AS numbers
    FROM picked
)
SELECT upload_id, line_no,
    CASE WHEN numbers[1] = trunc(numbers[1]) THEN try_cast(numbers[1] AS INT) END AS year,
    CASE WHEN numbers[2] = trunc(numbers[2]) THEN try_cast(numbers[2] AS INT) END AS month,
    nullif(codes[1], '') AS carrier, nullif(codes[2], '') AS airport,
    numbers[3] AS arr_flights, numbers[4] AS arr_del15,
    CASE WHEN arr_flights IS NOT NULL THEN arr_del15 / greatest(arr_flights, 1) END AS delay_rate
FROM parsed
