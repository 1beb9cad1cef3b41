-- The detail that each run's responses yield.
-- uses: scan_csv_tolerant
WITH taken AS (
    SELECT
        *,
        run_date AS scope,
        coalesce(
            nullif(regexp_replace(pitch_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
            full_name,
            pitch_type
        ) AS resolved_name
    FROM scan_csv_tolerant
    LEFT JOIN pitch_codes USING (pitch_type)
    WHERE game_type = 'R'
)
SELECT pitcher, scope AS run_date, game_pk, game_date, bucket, pitch_name FROM ${detail_rows}
