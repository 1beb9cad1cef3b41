-- The twelve declared columns of every pitch row.
SELECT
    pitcher, game_pk, game_date, game_type, inning, inning_topbot, at_bat_number,
    pitch_number, balls, strikes, pitch_type, pitch_name
FROM pitches
