WITH labels AS (
    SELECT trip_ref, tpep_pickup_datetime AS raw_pickup_datetime, tpep_dropoff_datetime AS raw_dropoff_datetime
    FROM taxi_trips_text
)
SELECT trip_ref, raw_pickup_datetime, raw_dropoff_datetime,
       CASE WHEN regexp_full_match(raw_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
                 AND substr(raw_pickup_datetime, 12, 2) < '24'
            THEN TRY_CAST(replace(raw_pickup_datetime, 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
       CASE WHEN regexp_full_match(raw_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
                 AND substr(raw_dropoff_datetime, 12, 2) < '24'
            THEN TRY_CAST(replace(raw_dropoff_datetime, 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime
FROM labels
