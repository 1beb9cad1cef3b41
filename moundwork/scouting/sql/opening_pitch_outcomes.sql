-- uses: opening_pitches, plate_appearance_sequences
SELECT
    pitcher, season, pitch_name,
    count(*) AS openers,
    count(pitch_result) AS judged,
    count(*) FILTER (pitch_result IN ('called_strike', 'swinging_strike', 'foul', 'hit_into_play'))
        / nullif(judged, 0) AS strike_rate,
    count(*) FILTER (pitch_result = 'swinging_strike')
        / nullif(count(*) FILTER (pitch_result IN ('swinging_strike', 'foul', 'hit_into_play')), 0)
        AS whiff_rate,
    count(pa_result) AS finished,
    count(*) FILTER (
        pa_result IN ('single', 'double', 'triple', 'home_run', 'walk', 'hit_by_pitch')
    ) / nullif(finished, 0) AS on_base_rate
FROM opening_pitches
LEFT JOIN plate_appearance_sequences USING (pitcher, game_pk, at_bat_number)
GROUP BY pitcher, season, pitch_name
