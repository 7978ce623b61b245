WITH files AS (
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_files
), numbered AS (
    SELECT file_path,
           list_position(lines, 'time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)') AS header_line,
           unnest(range(1, len(lines) + 1)) AS line_number,
           unnest(lines) AS raw_weather_row
    FROM files
)
SELECT file_path, CAST(line_number AS INTEGER) AS line_number, raw_weather_row
FROM numbered
WHERE line_number > header_line AND trim(raw_weather_row, ' ') <> ''
