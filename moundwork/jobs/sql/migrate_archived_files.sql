-- uses: archived_lines, archived_file_audit
SELECT DISTINCT pitcher, game_pk, game_date, bucket, pitch_name, file_name
FROM archived_lines
JOIN archived_file_audit USING (file_name)
WHERE pitcher IS NOT NULL
QUALIFY file_name = first_value(file_name) OVER (
    PARTITION BY pitcher, game_pk ORDER BY modified_at DESC, file_name DESC
)
