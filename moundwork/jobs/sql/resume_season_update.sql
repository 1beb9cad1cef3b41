-- uses: first_pitch_detail
SELECT
    pitcher, bucket,
    count(*) AS detail_rows,
    count(nullif(pitch_name, '')) AS named_rows,
    count(DISTINCT pitch_name) AS summary_rows,
    count(pitch_name) AS summary_count
FROM first_pitch_detail
GROUP BY ALL
