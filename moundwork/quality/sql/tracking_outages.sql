-- uses: current_pitches
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY at_bat_number, pitch_number) AS place
    FROM current_pitches
), unnamed AS (
    SELECT *, place - row_number() OVER (PARTITION BY game_pk ORDER BY place) AS stretch
    FROM placed
    WHERE pitch_name IS NULL
)
SELECT
    game_pk,
    arg_min(at_bat_number, place) AS first_at_bat,
    arg_min(pitch_number, place) AS first_pitch_number,
    arg_min(inning, place) AS first_inning,
    arg_max(at_bat_number, place) AS last_at_bat,
    arg_max(pitch_number, place) AS last_pitch_number,
    arg_max(inning, place) AS last_inning,
    count(*) AS pitch_count,
    count(DISTINCT pitcher) AS pitchers
FROM unnamed
GROUP BY game_pk, stretch
HAVING count(*) >= 5
