WITH versions AS (
    SELECT trip_ref, count(*) AS copies
    FROM taxi_trips_text
    GROUP BY trip_ref, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
             pu_location_id, do_location_id, payment_type, total_amount
)
SELECT trip_ref, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count
FROM versions
GROUP BY trip_ref
HAVING sum(copies) > 1
