-- uses: opening_pitches
WITH cells AS (
    SELECT
        pitcher, season, change_date, game_date < change_date AS is_before, pitch_name,
        count(*) AS thrown
    FROM (SELECT DISTINCT pitcher, season, game_date AS change_date FROM opening_pitches)
    JOIN opening_pitches USING (pitcher, season)
    GROUP BY ALL
), expectations AS (
    SELECT
        *,
        sum(thrown) OVER (PARTITION BY pitcher, change_date, is_before)
            * sum(thrown) OVER (PARTITION BY pitcher, change_date, pitch_name)
            / sum(thrown) OVER (PARTITION BY pitcher, change_date) AS expected
    FROM cells
), scores AS (
    SELECT
        pitcher, season, change_date,
        2 * sum(thrown * ln(thrown / expected)) AS g_statistic,
        (sum(thrown) FILTER (is_before))::BIGINT AS openers_before,
        (sum(thrown) FILTER (NOT is_before))::BIGINT AS openers_after
    FROM expectations
    GROUP BY ALL
), best AS (
    SELECT *
    FROM scores
    WHERE openers_before >= 20 AND openers_after >= 20
    QUALIFY g_statistic >= max(g_statistic) OVER (PARTITION BY pitcher, season) - 0.000001
)
SELECT * FROM best QUALIFY change_date = min(change_date) OVER (PARTITION BY pitcher, season)
