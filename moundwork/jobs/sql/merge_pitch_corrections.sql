-- uses: current_pitches
WITH deciding AS (
    SELECT *
    FROM pitch_corrections
    WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
      AND (change_kind = 'delete' OR change_kind = 'upsert' AND pitcher IS NOT NULL
           AND game_date IS NOT NULL AND inning IS NOT NULL AND inning_topbot IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY game_pk, at_bat_number, pitch_number
        ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
), merged AS (
    SELECT * FROM current_pitches ANTI JOIN deciding USING (game_pk, at_bat_number, pitch_number)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE change_kind = 'upsert'
)
SELECT
    pitcher, game_pk, game_date, game_type, inning, inning_topbot, at_bat_number,
    pitch_number, balls, strikes, pitch_type, pitch_name, correction_id
FROM merged
