-- uses: placed_pitches, migrate_archived_files
WITH taken AS (
    SELECT *, 0 AS scope FROM placed_pitches WHERE game_type = 'R'
), from_feed AS (
    SELECT * FROM ${detail_rows}
), combined AS (
    SELECT * FROM from_feed
    UNION ALL BY NAME
    SELECT * FROM migrate_archived_files ANTI JOIN from_feed USING (pitcher, game_pk)
)
SELECT
    pitcher, bucket, pitch_name,
    count(*) AS count,
    count(file_name) AS archived_count,
    count(DISTINCT year(game_date)) AS seasons,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    round_even(
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY pitcher, bucket) * 100 * 10, 0
    ) / 10 AS pct
FROM combined
WHERE pitch_name IS NOT NULL
GROUP BY pitcher, bucket, pitch_name
