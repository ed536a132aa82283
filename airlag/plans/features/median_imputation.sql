WITH frame AS ${training_frame},
filled AS (
    SELECT carrier, origin_airport, year, month, split, list_count([*COLUMNS('_(lag1|mean)$')]) AS known,
        coalesce(
            COLUMNS('^.*_(lag1|mean)$'), median(COLUMNS('^.*_(lag1|mean)$')) FILTER (split = 'train') OVER ()
        ) AS "\0"
    FROM frame
)
SELECT * EXCLUDE (known), (list_count([*COLUMNS('_(lag1|mean)$')]) - known)::INT AS imputed FROM filled
