SELECT date_trunc('minute', sent_at) AS minute_start, count(*) AS messages FROM delay_messages GROUP BY ALL
