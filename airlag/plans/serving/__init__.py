"""Batch prediction serving: the feature store, feature lookups, scoring and the prediction log."""
