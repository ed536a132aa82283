-- The unquoted cells of every uploaded line that isn't empty.
WITH lines AS (
    SELECT upload_id, line_no, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line
    FROM csv_uploads
)
SELECT upload_id, line_no, [
        if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM lines
WHERE line <> ''
