WITH files AS (
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_files
), numbered AS (
    SELECT file_path,
           TRY_CAST(split_part(lines[2], ',', 4) AS INTEGER) AS utc_offset_seconds,
           list_position(lines, 'time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)') AS header_line,
           unnest(range(1, len(lines) + 1)) AS line_number,
           unnest(lines) AS line
    FROM files
), fielded AS (
    SELECT *, string_split(line, ',') AS fields
    FROM numbered
    WHERE line_number > header_line AND trim(line, ' ') <> ''
), typed AS (
    SELECT file_path, line, utc_offset_seconds,
           fields[1] AS label,
           TRY_CAST(nullif(fields[2], '') AS DOUBLE) AS temperature_2m,
           TRY_CAST(nullif(fields[3], '') AS INTEGER) AS weather_code,
           TRY_CAST(nullif(fields[4], '') AS DOUBLE) AS precipitation,
           len(fields) <> 4
             OR (coalesce(fields[2], '') <> '' AND TRY_CAST(fields[2] AS DOUBLE) IS NULL)
             OR (coalesce(fields[3], '') <> '' AND TRY_CAST(fields[3] AS INTEGER) IS NULL)
             OR (coalesce(fields[4], '') <> '' AND TRY_CAST(fields[4] AS DOUBLE) IS NULL) AS corrupt
    FROM fielded
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?')
                     AND substr(label, 12, 2) < '24'
                THEN TRY_CAST(replace(label, 'T', ' ') AS TIMESTAMP) - to_seconds(utc_offset_seconds) END AS time_utc
    FROM typed
), observation_flags AS (
    SELECT *,
           time_utc IS NULL AS invalid_weather_timestamp,
           time_utc <> date_trunc('hour', time_utc) AS weather_not_on_hour,
           NOT (temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) AND NOT isinf(temperature_2m)) AS invalid_temperature,
           NOT (precipitation IS NOT NULL AND NOT isnan(precipitation) AND NOT isinf(precipitation)) OR precipitation < 0 AS invalid_precipitation,
           corrupt AS malformed_weather_row
    FROM timed
), accepted_observations AS (
    SELECT time_utc, temperature_2m, precipitation
    FROM observation_flags
    WHERE NOT (coalesce(invalid_weather_timestamp, false) OR coalesce(weather_not_on_hour, false)
            OR coalesce(invalid_temperature, false) OR coalesce(invalid_precipitation, false)
            OR coalesce(malformed_weather_row, false))
), instants AS (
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
    SELECT tpep_pickup_datetime, pickup_instant, trip_distance, total_amount,
           tpep_pickup_datetime IS NULL AS invalid_pickup_timestamp,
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
), accepted_trips AS (
    SELECT trip_distance, total_amount, date_trunc('hour', timezone('UTC', pickup_instant)) AS pickup_hour
    FROM flagged
    WHERE NOT (coalesce(invalid_pickup_timestamp, false) OR coalesce(invalid_dropoff_timestamp, false)
            OR coalesce(pickup_outside_analysis_period, false) OR coalesce(non_positive_duration, false)
            OR coalesce(excessive_duration, false) OR coalesce(invalid_trip_distance, false)
            OR coalesce(excessive_distance, false) OR coalesce(excessive_speed, false)
            OR coalesce(invalid_total_amount, false) OR coalesce(invalid_passenger_count, false))
), enriched AS (
    SELECT i.temperature_2m, p.precipitation
    FROM accepted_trips t
    LEFT JOIN accepted_observations i ON i.time_utc = t.pickup_hour
    LEFT JOIN accepted_observations p ON p.time_utc = t.pickup_hour + INTERVAL 1 HOUR
), counts AS (
    SELECT count(*) AS enriched_count,
           count_if(temperature_2m IS NULL) AS unmatched_count,
           count_if(precipitation IS NULL) AS missing_precipitation_count
    FROM enriched
)
SELECT enriched_count,
       CAST(unmatched_count AS BIGINT) AS unmatched_count,
       CAST(missing_precipitation_count AS BIGINT) AS missing_precipitation_count,
       CASE WHEN enriched_count > 0 THEN round(100 * (1 - unmatched_count / enriched_count), 4) END AS coverage_percent
FROM counts
