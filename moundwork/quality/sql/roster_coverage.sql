-- uses: season_pitches
SELECT
    pitcher,
    pitcher_name,
    count(DISTINCT game_pk) AS outings,
    count(DISTINCT game_pk) FILTER (inning = 1) AS starts,
    max(game_date) FILTER (inning = 1) AS last_start,
    CASE
        WHEN pitcher_name IS NULL THEN 'unlisted_starter'
        WHEN starts > 0 THEN 'listed_starter'
        WHEN outings > 0 THEN 'listed_reliever'
        ELSE 'listed_idle'
    END AS status
FROM roster
FULL JOIN season_pitches USING (pitcher)
GROUP BY pitcher, pitcher_name
HAVING pitcher_name IS NOT NULL OR starts > 0
