-- uses: season_pitches
SELECT
    pitcher, game_pk,
    min(game_date) AS game_date,
    max(inning) AS last_inning,
    count(DISTINCT at_bat_number) AS batters_faced,
    count(DISTINCT (at_bat_number, pitch_number)) FILTER (pitch_number IS NOT NULL) AS pitch_count
FROM season_pitches
GROUP BY pitcher, game_pk
HAVING bool_or(inning = 1)
