WITH sizes AS (
    SELECT upload_id, count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines FROM csv_uploads GROUP BY ALL
),
written AS (
    SELECT upload_id, data_lines, coalesce(cells, []) AS names
    FROM sizes LEFT JOIN (SELECT * FROM ${upload_cells} WHERE line_no = 1) USING (upload_id)
),
origin_renamed AS (
    SELECT * REPLACE (
        [if(name = 'origin_airport' AND NOT list_contains(names, 'airport'), 'airport', name) FOR name IN names]
            AS names
    )
    FROM written
),
renamed AS (
    SELECT upload_id, data_lines, [
            if(name IN ('YEAR', 'MONTH', 'CARRIER', 'AIRPORT', 'ARR_FLIGHTS', 'ARR_DEL15')
                AND NOT list_contains(names, lower(name)), lower(name), name)
            FOR name IN names
        ] AS column_names
    FROM origin_renamed
)
SELECT upload_id, column_names,
    [
        name FOR name IN ['airport', 'arr_del15', 'arr_flights', 'carrier', 'month', 'year']
        IF NOT list_contains(column_names, name)
    ] AS missing_columns,
    list_sort(list_distinct([
        name FOR name IN column_names
        IF regexp_full_match(name, 'arr_(del15|delay|cancelled|diverted)')
            OR regexp_full_match(name, '(carrier|weather|nas|security|late_aircraft)_(ct|delay)')
    ])) AS leakage_columns,
    missing_columns = [] AS accepted, data_lines
FROM renamed
