-- The listed pitchers' summary for the rows of `taken`.
-- uses: detail_rows
SELECT
    scope, pitcher, pitcher_name, bucket, pitch_name,
    count(*) AS count,
    round_even(
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY scope, pitcher, bucket) * 100 * 10, 0
    ) / 10 AS pct
FROM detail_rows
WHERE pitch_name IS NOT NULL
GROUP BY scope, pitcher, pitcher_name, bucket, pitch_name
