-- uses: placed_pitches
WITH openers AS (
    SELECT *
    FROM placed_pitches
    WHERE game_type = 'R' AND pitch_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pitcher, game_pk, at_bat_number
        ORDER BY pitch_number, balls, strikes, pitch_name, pitch_type, game_date, inning,
            inning_topbot, batter, catcher, stand, p_throws, home_team, away_team, outs_when_up,
            pitch_result, pa_result, release_speed, release_spin_rate, pfx_x, pfx_z, plate_x,
            plate_z, play_text, fetched_at
    ) = 1
)
SELECT
    pitcher, game_pk, at_bat_number, game_date, year(game_date)::INT AS season, inning,
    inning_topbot, resolved_name AS pitch_name, batter, catcher, stand, p_throws, outs_when_up,
    pitch_result, release_speed, plate_x, plate_z
FROM openers
WHERE balls = 0 AND strikes = 0 AND resolved_name IS NOT NULL
