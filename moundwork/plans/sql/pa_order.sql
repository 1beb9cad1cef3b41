SELECT
    pitcher, game_pk, inning, inning_topbot, at_bat_number,
    row_number() OVER (PARTITION BY pitcher, game_pk, inning, inning_topbot ORDER BY at_bat_number)
        AS pa_order,
    count(*) AS pitch_rows
FROM pitches
WHERE pitcher IS NOT NULL AND game_pk IS NOT NULL AND inning IS NOT NULL
  AND inning_topbot IS NOT NULL AND at_bat_number IS NOT NULL
GROUP BY pitcher, game_pk, inning, inning_topbot, at_bat_number
