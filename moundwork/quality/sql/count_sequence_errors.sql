-- uses: current_pitches
WITH judged AS (
    SELECT *, coalesce(balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2, false) AS legal
    FROM current_pitches
), paired AS (
    SELECT
        *,
        lag({number: pitch_number::BIGINT, b: balls, s: strikes, result: pitch_result, ok: legal})
            OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number) AS earlier
    FROM judged
)
SELECT
    game_pk, at_bat_number, pitch_number, pitcher, balls, strikes,
    CASE
        WHEN NOT legal THEN 'illegal_count'
        WHEN pitch_number <> coalesce(earlier.number + 1, 1) THEN 'number_gap'
        WHEN earlier IS NULL THEN CASE WHEN balls + strikes > 0 THEN 'wrong_count' END
        WHEN NOT earlier.ok OR earlier.result IS NULL THEN NULL
        WHEN balls <> earlier.b + (earlier.result IN ('ball', 'automatic_ball'))::INT
            OR strikes <> CASE
                WHEN earlier.result IN ('called_strike', 'swinging_strike', 'automatic_strike')
                    THEN earlier.s + 1
                WHEN earlier.result = 'foul' THEN least(earlier.s + 1, 2)
                ELSE earlier.s
            END THEN 'wrong_count'
    END AS "error"
FROM paired
WHERE "error" IS NOT NULL
