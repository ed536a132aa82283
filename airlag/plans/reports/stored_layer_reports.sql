WITH reports(report, source_table, report_rows, control_total) AS (
    SELECT 'delay_cost_report', 'landing', count(*), sum(delay_minutes) FROM ${delay_cost_report}
    UNION ALL SELECT 'yearly_delay_trend', 'silver', count(*), sum(mean_delay_rate) FROM ${yearly_delay_trend}
    UNION ALL SELECT 'forecast_summary', 'forecasts', count(*), sum(critical_risk_routes) FROM ${forecast_summary}
    UNION ALL SELECT 'forecast_monthly_risk', 'forecasts', count(*), sum(total_flights) FROM ${forecast_monthly_risk}
    UNION ALL SELECT 'forecast_classification_stats', 'forecasts', count(*), sum(above_cutoff)
        FROM ${forecast_classification_stats}
    UNION ALL SELECT 'forecast_search', 'forecasts', count(*), sum(arr_flights) FROM ${forecast_search}
    UNION ALL SELECT 'prediction_history_pages', 'log', count(*), sum(prediction) FROM ${prediction_history_pages}
),
sizes(source_table, source_rows) AS (
    SELECT 'landing', count(*) FROM flights
    UNION ALL SELECT 'silver', count(*) FROM ${silver_refresh}
    UNION ALL SELECT 'forecasts', count(*) FROM ${forecast_compaction}
    UNION ALL SELECT 'log', count(*) FROM prediction_log
)
SELECT report, source_table, source_rows, report_rows, coalesce(control_total, 0)::DOUBLE AS control_total
FROM reports JOIN sizes USING (source_table)
