-- The placeable pitch rows of the default season.
-- uses: placed_pitches
SELECT *
FROM placed_pitches
WHERE game_type = 'R' AND game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
