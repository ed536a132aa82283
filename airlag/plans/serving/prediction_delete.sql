SELECT * EXCLUDE (features_used) FROM prediction_log
WHERE NOT EXISTS (SELECT 1 FROM api_calls WHERE call_type = 'delete_prediction' AND target_id = request_id)
