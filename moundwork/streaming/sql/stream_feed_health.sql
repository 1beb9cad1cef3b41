-- uses: resolved_pitches
SELECT
    fetched_at::DATE AS fetch_date,
    count(*) AS pitch_rows,
    count(*) FILTER (
        pitcher IS NULL OR game_pk IS NULL OR game_date IS NULL OR inning IS NULL
        OR inning_topbot IS NULL OR at_bat_number IS NULL
    ) AS incomplete,
    count(*) - count(pitch_name) AS unnamed,
    count(pitch_type) - count(full_name) AS unknown_code,
    count(*) FILTER (fetched_at::DATE - game_date > 2) AS late,
    max(fetched_at::DATE - game_date)::INT AS max_delay_days
FROM resolved_pitches
GROUP BY ALL
