SELECT * EXCLUDE (carrier_delay_rate, airport_delay_rate)
FROM ${gold_bi_kpis}
JOIN ${gold_bi_trends} USING (carrier, airport, year, month)
JOIN ${gold_bi_ranks} USING (carrier, airport, year, month)
