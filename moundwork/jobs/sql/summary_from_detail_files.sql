-- uses: archived_lines
SELECT
    file_name, bucket, pitch_name,
    count(*) AS count,
    round_even(
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY file_name, bucket) * 100 * 10, 0
    ) / 10 AS pct
FROM archived_lines
WHERE pitch_name IS NOT NULL
GROUP BY file_name, bucket, pitch_name
