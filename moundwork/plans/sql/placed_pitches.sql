-- The pitch rows that can be placed in an outing.
-- uses: resolved_pitches
SELECT *
FROM resolved_pitches
WHERE pitcher IS NOT NULL AND game_pk IS NOT NULL AND game_date IS NOT NULL
  AND inning IS NOT NULL AND inning_topbot IS NOT NULL AND at_bat_number IS NOT NULL
