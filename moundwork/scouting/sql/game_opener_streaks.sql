-- uses: first_pitch_detail
WITH marked AS (
    SELECT *, pitch_name IS DISTINCT FROM lag(pitch_name) OVER career AS begins
    FROM first_pitch_detail
    WHERE bucket = 'Batter_1' AND pitch_name IS NOT NULL
    WINDOW career AS (PARTITION BY pitcher ORDER BY game_date, game_pk, at_bat_number)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER career AS streak_number
    FROM marked
    WINDOW career AS (PARTITION BY pitcher ORDER BY game_date, game_pk, at_bat_number)
)
SELECT
    pitcher, streak_number, pitch_name,
    count(*) AS length,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    streak_number = max(streak_number) OVER (PARTITION BY pitcher) AS is_current
FROM numbered
GROUP BY pitcher, streak_number, pitch_name
