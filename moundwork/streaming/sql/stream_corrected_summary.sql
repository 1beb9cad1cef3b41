-- uses: summaries_around_corrections
SELECT * EXCLUDE (scope) FROM summaries_around_corrections WHERE scope = 'new'
