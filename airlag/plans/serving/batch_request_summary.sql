WITH judged AS (
    SELECT batch_id, item_index, request_id,
        CASE WHEN request_id NOT IN (SELECT request_id FROM ${valid_requests}) THEN 'invalid'
            WHEN months IS NULL THEN 'no_features' END AS reason
    FROM prediction_requests
    LEFT JOIN (SELECT carrier, airport, count(*) AS months FROM ${silver_refresh} GROUP BY ALL) USING (carrier, airport)
    WHERE batch_id IS NOT NULL
)
SELECT batch_id, count(*) AS total, count(*) - count(reason) AS successful, count(reason) AS failed,
    count(*) FILTER (reason = 'invalid') AS invalid, count(*) FILTER (reason = 'no_features') AS unresolved,
    coalesce(
        list(struct_pack(item_index, request_id, reason) ORDER BY item_index, request_id) FILTER (reason IS NOT NULL),
        []
    ) AS errors
FROM judged
GROUP BY batch_id
