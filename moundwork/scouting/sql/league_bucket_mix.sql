-- uses: first_pitch_summary
WITH counts AS (
    SELECT pitcher, bucket, pitch_name, count FROM first_pitch_summary
    UNION ALL
    SELECT pitcher, 'ALL', pitch_name, sum(count) FROM first_pitch_summary GROUP BY ALL
), shares AS (
    SELECT
        *,
        count / sum(count) OVER (PARTITION BY bucket) AS of_league,
        count / sum(count) OVER (PARTITION BY pitcher, bucket)
            / count(DISTINCT pitcher) OVER (PARTITION BY bucket) AS of_pitchers
    FROM counts
)
SELECT
    bucket, pitch_name,
    sum(count)::BIGINT AS count,
    count(DISTINCT pitcher) AS pitchers,
    sum(of_league) AS pooled_share,
    sum(of_pitchers) AS mean_pitcher_share
FROM shares
GROUP BY ALL
