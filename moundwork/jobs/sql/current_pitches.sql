-- The newest version of every pitch, with its resolved name.
-- uses: placed_pitches
SELECT *
FROM placed_pitches
WHERE pitch_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_pk, at_bat_number, pitch_number
    ORDER BY fetched_at DESC, pitcher, game_date, game_type, inning, inning_topbot, balls, strikes,
        pitch_type, pitch_name, batter, catcher, stand, p_throws, home_team, away_team,
        outs_when_up, pitch_result, pa_result, release_speed, release_spin_rate, pfx_x, pfx_z,
        plate_x, plate_z, play_text
) = 1
