-- uses: resolved_pitches
SELECT
    pitch_type, pitch_name, resolved_name,
    CASE
        WHEN stripped_name IS NOT NULL THEN 'name'
        WHEN full_name IS NOT NULL THEN 'lookup'
        WHEN pitch_type IS NOT NULL THEN 'code'
        ELSE 'none'
    END AS source,
    full_name IS NOT NULL AS code_known,
    coalesce(full_name <> resolved_name, false) AS differs_from_lookup,
    count(*) AS pitch_rows
FROM resolved_pitches
GROUP BY ALL
