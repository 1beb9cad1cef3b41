-- uses: placed_pitches, scan_pitches, listed_start_rows
WITH stages(stage_number, stage, rows_kept) AS (
    SELECT 1, 'input', count(*) FROM pitches
    UNION ALL SELECT 2, 'complete', count(*) FROM placed_pitches
    UNION ALL SELECT 3, 'in_range', count(*) FROM placed_pitches
        WHERE game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
    UNION ALL SELECT 4, 'on_roster', count(*) FROM scan_pitches
    UNION ALL SELECT 5, 'regular_season', count(*) FROM scan_pitches WHERE game_type = 'R'
    UNION ALL SELECT 6, 'in_start', count(*) FROM listed_start_rows
    UNION ALL SELECT 7, 'opener', count(*) FROM listed_start_rows WHERE first_pitch
    UNION ALL SELECT 8, 'fresh', count(*) FROM listed_start_rows WHERE fresh
    UNION ALL SELECT 9, 'bucketed', count(bucket) FROM listed_start_rows
    UNION ALL SELECT 10, 'named', count(bucket || resolved_name) FROM listed_start_rows
)
SELECT *, lag(rows_kept, 1, rows_kept) OVER (ORDER BY stage_number) - rows_kept AS rows_lost
FROM stages
