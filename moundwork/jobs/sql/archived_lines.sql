-- The lines of the readable old detail files.
-- uses: archived_detail_files
SELECT
    file_name,
    modified_at,
    try_cast(split_part(line, ',', 1) AS BIGINT) AS game_pk,
    try_cast(split_part(line, ',', 2) AS DATE) AS game_date,
    split_part(line, ',', 3) AS bucket,
    nullif(split_part(line, ',', 4), '') AS pitch_name
FROM (SELECT *, unnest(data_lines) AS line FROM archived_detail_files WHERE readable)
