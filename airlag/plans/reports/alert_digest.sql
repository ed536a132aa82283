SELECT year, month, count(*) AS routes, sum(prediction)::BIGINT AS alerts,
    list(struct_pack(place := place::INT, carrier, origin_airport, probability, risk_score, alert_level) ORDER BY place)
        FILTER (place <= 10) AS riskiest
FROM ${alert_report}
GROUP BY year, month
