-- uses: declared_pitches
SELECT * FROM declared_pitches WHERE pitch_name IS NOT NULL
