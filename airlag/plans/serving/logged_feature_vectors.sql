WITH used AS (
    SELECT request_id, [*COLUMNS(* EXCLUDE (request_id))] AS vector,
        [UNPACK(alias(COLUMNS(* EXCLUDE (request_id))))] AS names
    FROM (SELECT request_id, features_used.* FROM prediction_log)
)
SELECT request_id, [coalesce(value, 0) FOR value IN vector] AS feature_vector,
    [names[i] FOR i IN range(1, 21) IF vector[i] IS NULL] AS missing_features
FROM used
