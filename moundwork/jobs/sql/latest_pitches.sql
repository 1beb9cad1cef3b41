-- uses: current_pitches
SELECT * EXCLUDE (full_name, stripped_name, resolved_name) FROM current_pitches
