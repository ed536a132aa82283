"""Model evaluation: ranking metrics, decision thresholds, confusion matrices and forecast errors.

Classifier scores have the columns `run_id`, `split`, `label` and `probability`.
"""
