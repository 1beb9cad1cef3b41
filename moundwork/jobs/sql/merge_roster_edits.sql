WITH deciding AS (
    SELECT *
    FROM roster_edits
    WHERE pitcher IS NOT NULL
      AND (edit_kind = 'drop'
           OR edit_kind IN ('add', 'rename') AND regexp_matches(pitcher_name, '[^\t-\r\x85\pZ]'))
    QUALIFY row_number() OVER (PARTITION BY pitcher ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT
    pitcher,
    r.pitcher_name AS old_name,
    CASE WHEN edit_kind IS NULL THEN r.pitcher_name WHEN edit_kind <> 'drop' THEN d.pitcher_name END
        AS new_name,
    CASE
        WHEN old_name = new_name THEN 'kept'
        WHEN old_name <> new_name THEN 'renamed'
        WHEN old_name IS NULL THEN 'added'
        ELSE 'dropped'
    END AS change
FROM roster r
FULL JOIN deciding d USING (pitcher)
WHERE old_name IS NOT NULL OR new_name IS NOT NULL
