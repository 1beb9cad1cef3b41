-- uses: round_pct
SELECT * EXCLUDE (pct) FROM round_pct
