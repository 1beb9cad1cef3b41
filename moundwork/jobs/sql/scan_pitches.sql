-- uses: placed_pitches
SELECT
    pitcher, game_pk, game_date, game_type, inning, inning_topbot, at_bat_number,
    pitch_number, balls, strikes, pitch_type, pitch_name
FROM placed_pitches
SEMI JOIN roster USING (pitcher)
WHERE game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
