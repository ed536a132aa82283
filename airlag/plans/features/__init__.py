"""Feature engineering: delay lags, temporal splits, encodings and imputation."""
