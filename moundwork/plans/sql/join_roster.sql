-- uses: declared_pitches
SELECT * FROM roster JOIN declared_pitches USING (pitcher)
