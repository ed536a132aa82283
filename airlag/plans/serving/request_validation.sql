SELECT request_id, request_id IN (SELECT request_id FROM ${valid_requests}) AS valid,
    if(carrier IS NULL, ['carrier'], []) || if(airport IS NULL, ['airport'], [])
        || if(month BETWEEN 1 AND 12, [], ['month']) || if(year BETWEEN 2000 AND 2050, [], ['year']) AS errors,
    if(carrier = '', ['empty_carrier'], []) || if(airport = '', ['empty_airport'], [])
        || if(count(batch_id) OVER (PARTITION BY batch_id) > 100, ['oversized_batch'], []) AS warnings
FROM prediction_requests
