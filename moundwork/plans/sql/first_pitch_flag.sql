SELECT
    pitcher, game_pk, at_bat_number, pitch_number, balls, strikes, pitch_type, pitch_name,
    pitch_name IS NOT NULL AND row_number() OVER (
        PARTITION BY pitcher, game_pk, at_bat_number, pitch_name IS NULL
        ORDER BY pitch_number, balls, strikes, pitch_name, pitch_type
    ) = 1 AS first_pitch
FROM pitches
WHERE pitcher IS NOT NULL AND game_pk IS NOT NULL AND at_bat_number IS NOT NULL
