-- uses: first_pitch_summary
SELECT
    pitcher,
    row_number() OVER (PARTITION BY pitcher ORDER BY bucket, pitch_name) AS "position",
    bucket, pitch_name, count, pct
FROM first_pitch_summary
