-- uses: opening_pitches
WITH sides AS (
    SELECT pitcher, season, pitch_name, true AS is_now FROM opening_pitches
    UNION ALL
    SELECT pitcher, season + 1, pitch_name, false FROM opening_pitches
), counts AS (
    SELECT
        pitcher, season, pitch_name,
        count(*) FILTER (is_now) AS this_year,
        count(*) FILTER (NOT is_now) AS last_year
    FROM sides
    GROUP BY ALL
), totalled AS (
    SELECT
        *,
        (sum(this_year) OVER (PARTITION BY pitcher, season))::BIGINT AS openers,
        (sum(last_year) OVER (PARTITION BY pitcher, season))::BIGINT AS previous_openers
    FROM counts
)
SELECT
    pitcher, season, openers, previous_openers,
    sum(abs(this_year / openers - last_year / previous_openers)) / 2 AS distance,
    first(pitch_name ORDER BY this_year * previous_openers - last_year * openers DESC, pitch_name)
        AS top_riser,
    count(*) FILTER (last_year = 0) AS added,
    count(*) FILTER (this_year = 0) AS dropped
FROM totalled
WHERE openers > 0 AND previous_openers > 0
GROUP BY ALL
