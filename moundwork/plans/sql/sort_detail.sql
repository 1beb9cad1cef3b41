-- uses: first_pitch_detail
SELECT
    pitcher,
    row_number() OVER (PARTITION BY pitcher ORDER BY game_date, game_pk, at_bat_number DESC)
        AS "position",
    game_pk, game_date, bucket, pitch_name
FROM first_pitch_detail
