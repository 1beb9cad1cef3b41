-- uses: season_pitches
WITH taken AS (
    SELECT *, 1 AS scope FROM season_pitches WHERE fetched_at < TIMESTAMP '2026-05-01'
    UNION ALL
    SELECT *, 2 FROM season_pitches WHERE fetched_at < TIMESTAMP '2026-08-01'
    UNION ALL
    SELECT *, 3 FROM season_pitches
)
SELECT scope AS load_number, pitcher, bucket, pitch_name, count, pct FROM ${summary_rows}
