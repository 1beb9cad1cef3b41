-- uses: first_pitch_detail
SELECT
    pitcher, as_of, bucket, pitch_name,
    count(*) AS prior_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, as_of, bucket) AS prior_share,
    max(game_date) AS last_thrown
FROM (SELECT DISTINCT pitcher, game_date AS as_of FROM first_pitch_detail)
JOIN first_pitch_detail USING (pitcher)
WHERE game_date < as_of AND pitch_name IS NOT NULL
GROUP BY pitcher, as_of, bucket, pitch_name
