-- uses: bucket_share
SELECT
    pitcher, pitcher_name, bucket, total,
    count(*) AS pitch_kinds,
    list(pitch_name ORDER BY count DESC, pitch_name)[1] AS top_pitch,
    list(pitch_name ORDER BY count DESC, pitch_name)[2] AS second_pitch,
    max(count / total) AS top_share,
    sum(count / total * log2(total / count)) AS entropy_bits
FROM bucket_share
JOIN roster USING (pitcher)
GROUP BY ALL
