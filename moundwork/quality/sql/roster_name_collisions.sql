WITH names AS (
    SELECT
        regexp_replace(lower(strip_accents(pitcher_name)), '[^a-z0-9]', '', 'g') AS folded_name, *
    FROM roster
)
SELECT *, count(*) OVER (PARTITION BY folded_name) AS pitchers
FROM names
WHERE folded_name <> ''
QUALIFY pitchers > 1
