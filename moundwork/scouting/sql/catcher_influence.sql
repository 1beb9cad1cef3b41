-- uses: opening_pitches
WITH counts AS (
    SELECT pitcher, catcher, pitch_name, count(*) AS thrown
    FROM opening_pitches
    WHERE catcher IS NOT NULL
    GROUP BY pitcher, catcher, pitch_name
    QUALIFY count(DISTINCT catcher) OVER (PARTITION BY pitcher) > 1
), batteries AS (
    SELECT pitcher, catcher, sum(thrown) AS together FROM counts GROUP BY ALL
), parts AS (
    SELECT catcher, pitch_name, thrown AS seen, 0::DOUBLE AS due FROM counts
    UNION ALL
    SELECT
        b.catcher, pitch_name, 0,
        together * thrown / sum(thrown) OVER (PARTITION BY b.pitcher, b.catcher)
    FROM batteries b
    JOIN counts c ON c.pitcher = b.pitcher AND c.catcher <> b.catcher
)
SELECT
    catcher, pitch_name,
    sum(seen)::BIGINT AS observed,
    sum(due) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM parts
GROUP BY catcher, pitch_name
