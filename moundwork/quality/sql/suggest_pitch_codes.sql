-- uses: resolved_pitches
WITH usage AS (
    SELECT pitch_type, stripped_name, count(*) AS thrown
    FROM resolved_pitches
    WHERE pitch_type IS NOT NULL AND stripped_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    pitch_type,
    full_name,
    first(stripped_name ORDER BY thrown DESC, stripped_name) AS feed_name,
    coalesce(sum(thrown), 0)::BIGINT AS named_rows,
    max(thrown) / sum(thrown) AS agreement,
    CASE
        WHEN feed_name = full_name THEN 'keep'
        WHEN feed_name <> full_name THEN 'respell'
        WHEN feed_name IS NULL THEN 'no_evidence'
        ELSE 'add'
    END AS suggestion
FROM pitch_codes
FULL JOIN usage USING (pitch_type)
GROUP BY pitch_type, full_name
