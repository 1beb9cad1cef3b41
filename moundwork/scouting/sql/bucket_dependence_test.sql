-- uses: first_pitch_summary
WITH by_bucket AS (
    SELECT pitcher, bucket, sum(count) AS bucket_total FROM first_pitch_summary GROUP BY ALL
), by_name AS (
    SELECT pitcher, pitch_name, sum(count) AS name_total FROM first_pitch_summary GROUP BY ALL
), cells AS (
    SELECT
        pitcher, bucket, pitch_name,
        coalesce(count, 0) AS observed,
        bucket_total * name_total / sum(count) OVER (PARTITION BY pitcher) AS expected
    FROM by_bucket
    JOIN by_name USING (pitcher)
    LEFT JOIN first_pitch_summary USING (pitcher, bucket, pitch_name)
)
SELECT
    pitcher,
    sum(observed)::BIGINT AS total,
    count(DISTINCT bucket) AS buckets,
    count(DISTINCT pitch_name) AS pitch_kinds,
    (buckets - 1) * (pitch_kinds - 1) AS degrees_of_freedom,
    CASE WHEN degrees_of_freedom > 0 THEN sum(pow(observed - expected, 2) / expected) END
        AS chi_square
FROM cells
GROUP BY pitcher
