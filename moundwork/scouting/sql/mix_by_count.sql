-- uses: current_pitches
WITH counts AS (
    SELECT
        pitcher, year(game_date)::INT AS season, balls, strikes, resolved_name AS pitch_name,
        count(*) AS count
    FROM current_pitches
    WHERE game_type = 'R' AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
      AND resolved_name IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, count / sum(count) OVER (PARTITION BY pitcher, season, balls, strikes) AS share
    FROM counts
), fresh AS (
    SELECT pitcher, season, map(list(pitch_name), list(share)) AS mix
    FROM shares
    WHERE balls = 0 AND strikes = 0
    GROUP BY ALL
)
SELECT shares.*, CASE WHEN mix IS NOT NULL THEN coalesce(mix[pitch_name], 0) END AS fresh_share
FROM shares
LEFT JOIN fresh USING (pitcher, season)
