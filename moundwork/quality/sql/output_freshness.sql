-- uses: refresh_outputs
WITH published AS (
    SELECT pitcher, run_date AS published_run, max(game_date) AS last_game
    FROM refresh_outputs
    GROUP BY ALL
), aged AS (
    SELECT
        *,
        (SELECT count(DISTINCT run_date) FROM feed_responses WHERE run_date > published_run)::INT
            AS runs_behind
    FROM published
)
SELECT
    *,
    CASE WHEN runs_behind = 0 THEN 'current' WHEN runs_behind > 0 THEN 'stale'
        ELSE 'never_published' END AS status
FROM roster
LEFT JOIN aged USING (pitcher)
