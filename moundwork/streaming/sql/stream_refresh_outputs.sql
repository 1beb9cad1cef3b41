-- uses: refresh_outputs
SELECT
    pitcher, run_date, bucket, pitch_name,
    count(*) AS count,
    round_even(
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY pitcher, bucket) * 100 * 10, 0
    ) / 10 AS pct
FROM refresh_outputs
WHERE pitch_name IS NOT NULL
GROUP BY pitcher, run_date, bucket, pitch_name
