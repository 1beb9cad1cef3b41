-- uses: distinct_starts, opening_pitches, plate_appearance_sequences
WITH turns AS (
    SELECT pitcher, game_pk, at_bat_number, a.batter, pitch_name
    FROM plate_appearance_sequences a
    SEMI JOIN distinct_starts USING (pitcher, game_pk)
    SEMI JOIN roster USING (pitcher)
    LEFT JOIN opening_pitches USING (pitcher, game_pk, at_bat_number)
    QUALIFY a.batter
        = first_value(a.batter) OVER (PARTITION BY pitcher, game_pk ORDER BY at_bat_number)
)
SELECT
    pitcher, game_pk, batter,
    list(at_bat_number ORDER BY at_bat_number)[1] AS first_at_bat,
    list(at_bat_number ORDER BY at_bat_number)[2] AS second_at_bat,
    list(pitch_name ORDER BY at_bat_number)[1] AS first_pitch_name,
    list(pitch_name ORDER BY at_bat_number)[2] AS second_pitch_name,
    first_pitch_name = second_pitch_name AS same_pitch
FROM turns
GROUP BY pitcher, game_pk, batter
HAVING count(*) > 1
