-- uses: first_pitch_detail
WITH games AS (
    SELECT
        pitcher, game_pk,
        row_number() OVER (PARTITION BY pitcher ORDER BY min(game_date) DESC, game_pk DESC) AS age
    FROM first_pitch_detail
    GROUP BY pitcher, game_pk
), counts AS (
    SELECT
        pitcher, bucket, pitch_name,
        count(*) AS season_count,
        count(*) FILTER (age <= 5) AS recent_count
    FROM first_pitch_detail
    JOIN games USING (pitcher, game_pk)
    WHERE pitch_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    pitcher, bucket, pitch_name,
    season_count,
    season_count / sum(season_count) OVER own AS season_share,
    recent_count,
    recent_count / nullif(sum(recent_count) OVER own, 0) AS recent_share
FROM counts
WINDOW own AS (PARTITION BY pitcher, bucket)
