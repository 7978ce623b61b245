WITH instants AS (
    SELECT *,
           CASE WHEN timezone('America/New_York', timezone('America/New_York', tpep_pickup_datetime) - INTERVAL 1 HOUR) = tpep_pickup_datetime
                THEN timezone('America/New_York', tpep_pickup_datetime) - INTERVAL 1 HOUR
                ELSE timezone('America/New_York', tpep_pickup_datetime) END AS pickup_instant,
           CASE WHEN timezone('America/New_York', timezone('America/New_York', tpep_dropoff_datetime) - INTERVAL 1 HOUR) = tpep_dropoff_datetime
                THEN timezone('America/New_York', tpep_dropoff_datetime) - INTERVAL 1 HOUR
                ELSE timezone('America/New_York', tpep_dropoff_datetime) END AS dropoff_instant
    FROM taxi_trips
), measured AS (
    SELECT *,
           epoch(dropoff_instant) - epoch(pickup_instant) AS seconds,
           trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND NOT isinf(trip_distance) AS distance_finite,
           total_amount IS NOT NULL AND NOT isnan(total_amount) AND NOT isinf(total_amount) AS amount_finite,
           passenger_count IS NOT NULL AND NOT isnan(passenger_count) AND NOT isinf(passenger_count) AS passengers_finite
    FROM instants
), flagged AS (
    SELECT tpep_pickup_datetime IS NULL AS invalid_pickup_timestamp,
           tpep_dropoff_datetime IS NULL AS invalid_dropoff_timestamp,
           tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00' AS pickup_outside_analysis_period,
           seconds <= 0 AS non_positive_duration,
           seconds > 86400 AS excessive_duration,
           NOT distance_finite OR trip_distance <= 0 AS invalid_trip_distance,
           distance_finite AND trip_distance > 200 AS excessive_distance,
           distance_finite AND (CASE WHEN seconds > 0 THEN trip_distance * 3600 / seconds END) > 100 AS excessive_speed,
           NOT amount_finite OR total_amount < 0 AS invalid_total_amount,
           passenger_count IS NOT NULL AND (NOT passengers_finite OR passenger_count < 0) AS invalid_passenger_count
    FROM measured
), counted AS (
    SELECT 'invalid_pickup_timestamp' AS reason, count_if(invalid_pickup_timestamp) AS count FROM flagged
    UNION ALL SELECT 'invalid_dropoff_timestamp', count_if(invalid_dropoff_timestamp) FROM flagged
    UNION ALL SELECT 'pickup_outside_analysis_period', count_if(pickup_outside_analysis_period) FROM flagged
    UNION ALL SELECT 'non_positive_duration', count_if(non_positive_duration) FROM flagged
    UNION ALL SELECT 'excessive_duration', count_if(excessive_duration) FROM flagged
    UNION ALL SELECT 'invalid_trip_distance', count_if(invalid_trip_distance) FROM flagged
    UNION ALL SELECT 'excessive_distance', count_if(excessive_distance) FROM flagged
    UNION ALL SELECT 'excessive_speed', count_if(excessive_speed) FROM flagged
    UNION ALL SELECT 'invalid_total_amount', count_if(invalid_total_amount) FROM flagged
    UNION ALL SELECT 'invalid_passenger_count', count_if(invalid_passenger_count) FROM flagged
)
SELECT reason, CAST(count AS BIGINT) AS count FROM counted WHERE count > 0 ORDER BY reason
