-- uses: season_pitches
SELECT
    pitcher, game_pk, game_date, game_type, inning, inning_topbot, at_bat_number,
    pitch_number, balls, strikes, pitch_type, pitch_name
FROM season_pitches
QUALIFY bool_or(inning = 1) OVER (PARTITION BY pitcher, game_pk)
