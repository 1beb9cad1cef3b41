-- uses: bucket_share
SELECT
    pitcher, bucket, pitch_name, count,
    count / total AS share,
    (sum(count) OVER (PARTITION BY bucket, pitch_name) - count)
        / nullif(sum(count) OVER (PARTITION BY bucket) - total, 0) AS others_share,
    share / nullif(others_share, 0) AS lift,
    rank() OVER (PARTITION BY bucket, pitch_name ORDER BY count / total DESC) AS share_rank
FROM bucket_share
