-- uses: season_pitches
WITH runs(scope, pitches_before, edits_before) AS (
    VALUES
        (1, TIMESTAMP '2026-05-01', TIMESTAMP '-infinity'),
        (2, TIMESTAMP '2026-08-01', TIMESTAMP '2026-08-01'),
        (3, NULL, NULL)
), taken AS (
    SELECT season_pitches.*, scope
    FROM season_pitches JOIN runs ON fetched_at < pitches_before OR pitches_before IS NULL
), deciding AS (
    SELECT scope, pitcher, pitcher_name, edit_kind
    FROM roster_edits JOIN runs ON edited_at < edits_before OR edits_before IS NULL
    WHERE pitcher IS NOT NULL
      AND (edit_kind = 'drop'
           OR edit_kind IN ('add', 'rename') AND regexp_matches(pitcher_name, '[^\t-\r\x85\pZ]'))
    QUALIFY row_number() OVER (PARTITION BY scope, pitcher ORDER BY edited_at DESC, edit_id DESC) = 1
), listed AS (
    SELECT scope, pitcher, pitcher_name
    FROM (SELECT * FROM roster, runs) ANTI JOIN deciding USING (scope, pitcher)
    UNION ALL
    SELECT scope, pitcher, pitcher_name FROM deciding WHERE edit_kind <> 'drop'
)
SELECT
    scope AS run_number, pitcher, pitcher_name, bucket, resolved_name AS pitch_name,
    count(*) AS count,
    round_even(
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY scope, pitcher, bucket) * 100 * 10, 0
    ) / 10 AS pct
FROM ${sequenced_rows} JOIN listed USING (scope, pitcher)
WHERE in_start AND bucket IS NOT NULL AND resolved_name IS NOT NULL
GROUP BY scope, pitcher, pitcher_name, bucket, resolved_name
