-- DuckDB has no canonical decomposition; strip_accents gives the same letters for Latin names.
-- uses: archived_detail_files, archived_lines
WITH stems AS (
    SELECT *, file_name[:-17] AS stem FROM archived_detail_files
), candidates AS (
    SELECT
        *,
        (SELECT list(pitcher) FROM roster WHERE pitcher_name = stem) AS exact,
        (
            SELECT list(pitcher)
            FROM roster
            WHERE regexp_replace(lower(strip_accents(pitcher_name)), '[^a-z0-9]', '', 'g')
                = nullif(regexp_replace(lower(strip_accents(stem)), '[^a-z0-9]', '', 'g'), '')
        ) AS folded
    FROM stems
), games AS (
    SELECT
        file_name,
        max(game_date) AS game_date,
        list_has_all(list(bucket), ['Leadoff_2nd_PA', 'Inning_2_leadoff', 'Inning_3_leadoff'])
            AS has_all
    FROM archived_lines
    GROUP BY file_name, game_pk
), contents AS (
    SELECT file_name, max(game_date) AS last_date, bool_or(has_all) AS any_has_all
    FROM games
    GROUP BY ALL
)
SELECT
    file_name,
    CASE WHEN len(coalesce(exact, folded)) = 1 THEN coalesce(exact, folded)[1] END AS pitcher,
    CASE
        WHEN len(coalesce(exact, folded)) > 1 THEN 'ambiguous'
        WHEN exact IS NOT NULL THEN 'exact'
        WHEN folded IS NOT NULL THEN 'folded'
        ELSE 'none'
    END AS name_match,
    readable,
    CASE WHEN readable THEN len(data_lines) END AS detail_rows,
    last_date,
    CASE WHEN readable THEN coalesce(any_has_all, false) END AS old_rules
FROM candidates
LEFT JOIN contents USING (file_name)
