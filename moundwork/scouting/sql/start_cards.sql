-- uses: first_pitch_detail
SELECT
    pitcher, pitcher_name, game_pk,
    min(game_date) AS game_date,
    row_number() OVER career AS start_number,
    (min(game_date) - lag(min(game_date)) OVER career)::INT AS days_since_previous,
    first(pitch_name ORDER BY at_bat_number) FILTER (bucket = 'Batter_1') AS batter_1,
    first(pitch_name ORDER BY at_bat_number) FILTER (bucket = 'Batter_2') AS batter_2,
    first(pitch_name ORDER BY at_bat_number) FILTER (bucket = 'Batter_3') AS batter_3,
    first(pitch_name ORDER BY at_bat_number) FILTER (bucket = 'Inning_2_leadoff')
        AS inning_2_leadoff,
    first(pitch_name ORDER BY at_bat_number) FILTER (bucket = 'Inning_3_leadoff')
        AS inning_3_leadoff,
    first(pitch_name ORDER BY at_bat_number) FILTER (bucket = 'Leadoff_2nd_PA') AS leadoff_2nd_pa
FROM first_pitch_detail
GROUP BY pitcher, pitcher_name, game_pk
WINDOW career AS (PARTITION BY pitcher ORDER BY min(game_date), game_pk)
