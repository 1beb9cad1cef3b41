-- uses: first_pitch_summary
SELECT
    pitcher, bucket, pitch_name, count,
    (sum(count) OVER (PARTITION BY pitcher, bucket))::BIGINT AS total,
    count / total * 100 AS share_pct,
    pct
FROM first_pitch_summary
