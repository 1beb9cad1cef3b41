-- uses: run_details
WITH newest AS (
    SELECT max(run_date) AS run_date FROM feed_responses
), fetches AS (
    SELECT pitcher, bool_or(used) AS fetched
    FROM classify_feed_responses JOIN newest USING (run_date)
    GROUP BY ALL
), scanned AS (
    SELECT
        pitcher,
        count(*) AS pitches,
        count(DISTINCT game_pk) FILTER (inning = 1 AND game_type = 'R') AS games
    FROM scan_csv_tolerant JOIN newest USING (run_date)
    GROUP BY ALL
), written AS (
    SELECT
        pitcher,
        count(*) AS details,
        count(DISTINCT (bucket, pitch_name)) FILTER (pitch_name IS NOT NULL) AS summaries
    FROM run_details JOIN newest USING (run_date)
    GROUP BY ALL
)
SELECT
    pitcher,
    pitcher_name,
    CASE
        WHEN fetched IS NULL THEN 'not_fetched'
        WHEN NOT fetched THEN 'fetch_failed'
        WHEN pitches IS NULL THEN 'no_pitches'
        WHEN games = 0 THEN 'no_starts'
        WHEN details IS NULL THEN 'no_buckets'
        ELSE 'written'
    END AS status,
    coalesce(pitches, 0) AS pitch_rows,
    coalesce(games, 0) AS starts,
    coalesce(details, 0) AS detail_rows,
    coalesce(summaries, 0) AS summary_rows
FROM roster
LEFT JOIN fetches USING (pitcher)
LEFT JOIN scanned USING (pitcher)
LEFT JOIN written USING (pitcher)
