WITH files AS (
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_files
    UNION ALL
    SELECT file_path, string_split_regex(content, '\r?\n') AS lines FROM weather_feed_resends
)
SELECT file_path, TRY_CAST(split_part(lines[2], ',', 4) AS INTEGER) AS utc_offset_seconds
FROM files
