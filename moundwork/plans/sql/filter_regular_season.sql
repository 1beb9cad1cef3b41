-- uses: declared_pitches
SELECT * FROM declared_pitches WHERE game_type = 'R'
