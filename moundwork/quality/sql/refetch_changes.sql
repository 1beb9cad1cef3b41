-- uses: scan_csv_tolerant
WITH numbered AS (
    SELECT * FROM scan_csv_tolerant WHERE pitch_number IS NOT NULL
), comparisons AS (
    SELECT
        pitcher, run_date,
        lag(run_date) OVER (PARTITION BY pitcher ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT pitcher, run_date FROM numbered)
), readings AS (
    SELECT
        c.*, game_pk, at_bat_number, pitch_number, balls, strikes, pitch_type,
        min(game_date) AS game_date,
        bool_or(n.run_date = previous_run) AS in_old,
        bool_or(n.run_date = c.run_date) AS in_new
    FROM comparisons c
    JOIN numbered n ON n.pitcher = c.pitcher AND n.run_date IN (c.run_date, previous_run)
    WHERE previous_run IS NOT NULL
    GROUP BY ALL
)
SELECT
    pitcher, run_date, previous_run, game_pk, at_bat_number, pitch_number,
    CASE
        WHEN NOT bool_or(in_new) THEN 'withdrawn'
        WHEN NOT bool_or(in_old) THEN CASE WHEN min(game_date) < previous_run THEN 'late' END
        WHEN bool_or(in_old <> in_new) THEN 'changed'
    END AS change,
    min(pitch_type) FILTER (in_old) AS old_type,
    min(pitch_type) FILTER (in_new) AS new_type
FROM readings
GROUP BY pitcher, run_date, previous_run, game_pk, at_bat_number, pitch_number
HAVING change IS NOT NULL
