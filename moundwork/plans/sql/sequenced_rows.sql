-- The rows of `taken` with their place in the outing and their bucket, separately per `scope`.
SELECT
    *,
    CASE
        WHEN NOT fresh THEN NULL
        WHEN inning = 1 AND pa_order <= 3 THEN 'Batter_' || pa_order
        WHEN inning IN (2, 3) AND pa_order = 1 THEN 'Inning_' || inning || '_leadoff'
        WHEN slot_seq = 1 THEN 'Leadoff_2nd_PA'
    END AS bucket
FROM (
    SELECT
        *,
        CASE WHEN leadoff THEN
            row_number() OVER (PARTITION BY scope, pitcher, game_pk, leadoff ORDER BY at_bat_number)
        ELSE 0 END - 1 AS slot_seq
    FROM (
        SELECT
            *,
            coalesce(first_pitch AND balls = 0 AND strikes = 0, false) AS fresh,
            fresh AND pa_order = 1 AS leadoff
        FROM (
            SELECT
                *,
                bool_or(inning = 1) OVER (PARTITION BY scope, pitcher, game_pk) AS in_start,
                dense_rank() OVER (
                    PARTITION BY scope, pitcher, game_pk, inning, inning_topbot
                    ORDER BY at_bat_number
                ) AS pa_order,
                pitch_name IS NOT NULL AND row_number() OVER (
                    PARTITION BY scope, pitcher, game_pk, at_bat_number, pitch_name IS NULL
                    ORDER BY pitch_number, balls, strikes, pitch_name, pitch_type,
                        game_date, inning, inning_topbot
                ) = 1 AS first_pitch
            FROM taken
        )
    )
)
