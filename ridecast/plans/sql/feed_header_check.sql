WITH files AS (
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_files
    UNION ALL
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_resends
), checked AS (
    SELECT file_path,
           list_contains(lines, 'time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)') AS has_exact_header,
           CAST(len(list_filter(lines, lambda line: starts_with(line, 'time,'))) AS BIGINT) AS time_line_count
    FROM files
)
SELECT file_path, has_exact_header, time_line_count
FROM checked
WHERE NOT has_exact_header OR time_line_count <> 1
