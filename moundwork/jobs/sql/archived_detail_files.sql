-- The old detail files with their data lines, and whether each is readable.
WITH texts AS (
    SELECT
        file_name,
        modified_at,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM archived_files
    WHERE ends_with(file_name, '_first_pitch.csv')
)
SELECT
    file_name,
    modified_at,
    lines[2:] AS data_lines,
    lines[1] IS NOT DISTINCT FROM 'game_pk,game_date,bucket,pitch_name' AND len(list_filter(
        lines[2:],
        lambda line: NOT regexp_full_match(line, '\d{1,18},\d{4}-\d\d-\d\d,[^,]+,[^,]*')
            OR coalesce(year(try_cast(split_part(line, ',', 2) AS DATE)), 0) < 1
    )) = 0 AS readable
FROM texts
