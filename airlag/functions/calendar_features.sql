SELECT month::INT AS month, round(sin(2 * pi() * month / 12), 6) + 0 AS month_sin,
    round(cos(2 * pi() * month / 12), 6) + 0 AS month_cos, (month IN (6, 7, 8))::INT AS is_summer,
    (month IN (12, 1, 2))::INT AS is_winter, (month IN (11, 12))::INT AS is_holiday_season
FROM range(1, 13) AS months(month)
