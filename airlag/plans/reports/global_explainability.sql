SELECT top_feature_1, top_feature_2, top_feature_3, count(*) AS forecasts,
    avg(COLUMNS('^top_feature_(.)_importance$')) AS "avg_importance_\1",
    row_number() OVER (ORDER BY count(*) DESC, top_feature_1, top_feature_2, top_feature_3) AS place
FROM ${forecast_compaction}
GROUP BY top_feature_1, top_feature_2, top_feature_3
