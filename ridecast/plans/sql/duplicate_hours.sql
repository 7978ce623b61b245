WITH all_files AS (
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_files
    UNION ALL
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_resends
), files AS (
    SELECT * FROM all_files
    WHERE list_contains(lines, 'time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)')
      AND len(list_filter(lines, lambda line: starts_with(line, 'time,'))) = 1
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
), accepted AS (
    SELECT file_path, time_utc, temperature_2m, weather_code, precipitation
    FROM observation_flags
    WHERE NOT (coalesce(invalid_weather_timestamp, false) OR coalesce(weather_not_on_hour, false)
            OR coalesce(invalid_temperature, false) OR coalesce(invalid_precipitation, false)
            OR coalesce(malformed_weather_row, false))
)
SELECT time_utc, count(*) AS row_count
FROM accepted
GROUP BY time_utc
HAVING count(*) > 1
