-- The summary of the current pitches (scope 'old') and of the corrected ones (scope 'new').
-- uses: latest_pitches, merge_pitch_corrections
WITH taken AS (
    SELECT
        *,
        coalesce(
            nullif(regexp_replace(pitch_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
            full_name,
            pitch_type
        ) AS resolved_name
    FROM (
        SELECT *, 'old' AS scope FROM latest_pitches
        UNION ALL BY NAME
        SELECT *, 'new' AS scope FROM merge_pitch_corrections
    )
    LEFT JOIN pitch_codes USING (pitch_type)
    WHERE game_type = 'R' AND game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31'
)
SELECT * FROM ${summary_rows}
