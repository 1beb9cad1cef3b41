-- uses: summaries_around_corrections
SELECT
    pitcher, bucket, pitch_name,
    max(count) FILTER (scope = 'old') AS old_count,
    max(count) FILTER (scope = 'new') AS new_count,
    max(pct) FILTER (scope = 'old') AS old_pct,
    max(pct) FILTER (scope = 'new') AS new_pct
FROM summaries_around_corrections
GROUP BY ALL
HAVING old_count IS DISTINCT FROM new_count OR old_pct IS DISTINCT FROM new_pct
