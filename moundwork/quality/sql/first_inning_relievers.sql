-- uses: current_pitches
WITH ordered AS (
    SELECT
        *,
        first_value(pitcher) OVER half AS starter,
        row_number() OVER half - 1 AS pitches_before,
        pitch_number > min(pitch_number) OVER (PARTITION BY game_pk, inning_topbot, at_bat_number)
            AS mid_appearance
    FROM current_pitches
    WHERE game_type = 'R' AND game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
      AND inning = 1
    WINDOW half AS (PARTITION BY game_pk, inning_topbot ORDER BY at_bat_number, pitch_number)
)
SELECT DISTINCT ON (game_pk, inning_topbot, pitcher)
    game_pk, inning_topbot, pitcher, starter, at_bat_number AS entry_at_bat,
    pitch_number AS entry_pitch, pitches_before, mid_appearance,
    pitcher IN (SELECT pitcher FROM roster) AS on_roster
FROM ordered
WHERE pitcher <> starter
ORDER BY pitches_before
