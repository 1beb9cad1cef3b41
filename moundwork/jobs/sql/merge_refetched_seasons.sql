-- uses: scan_pitches, scan_csv_tolerant
WITH newest AS (
    SELECT pitcher, max(run_date) AS run_date
    FROM scan_csv_tolerant SEMI JOIN roster USING (pitcher)
    GROUP BY ALL
)
SELECT s.*, NULL::DATE AS run_date
FROM scan_pitches s
LEFT JOIN newest USING (pitcher)
WHERE newest.run_date IS NULL OR game_date >= newest.run_date
UNION ALL BY NAME
SELECT *
FROM scan_csv_tolerant
SEMI JOIN newest USING (pitcher, run_date)
WHERE game_date < run_date
