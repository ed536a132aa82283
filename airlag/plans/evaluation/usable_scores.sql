-- Parquet statistics ignore NaN and can let DuckDB skip the range check, so NaN is excluded by name.
SELECT * FROM model_scores WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
