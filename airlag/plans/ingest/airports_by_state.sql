SELECT (row_number() OVER (ORDER BY count(*) DESC, state))::INT AS place, state, count(*) AS airports
FROM ${accepted_airports}
WHERE state <> 'Unknown'
GROUP BY state
QUALIFY place <= 10
