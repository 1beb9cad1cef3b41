-- uses: current_pitches
SELECT
    pitcher, game_pk, at_bat_number,
    first(game_date ORDER BY pitch_number) AS game_date,
    first(inning ORDER BY pitch_number) AS inning,
    first(batter ORDER BY pitch_number) FILTER (batter IS NOT NULL) AS batter,
    count(*) AS pitch_count,
    string_agg(coalesce(pitch_type, '?'), '>' ORDER BY pitch_number) AS pitch_sequence,
    last(pa_result ORDER BY pitch_number) FILTER (pa_result IS NOT NULL) AS pa_result
FROM current_pitches
WHERE game_type = 'R'
GROUP BY pitcher, game_pk, at_bat_number
