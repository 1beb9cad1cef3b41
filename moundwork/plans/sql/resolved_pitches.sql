-- Every pitch row, with unusable measurements as null and the name that reports show.
SELECT
    p.* REPLACE (
        CASE WHEN isfinite(release_speed) THEN release_speed END AS release_speed,
        CASE WHEN isfinite(release_spin_rate) THEN release_spin_rate END AS release_spin_rate,
        CASE WHEN isfinite(pfx_x) THEN pfx_x END AS pfx_x,
        CASE WHEN isfinite(pfx_z) THEN pfx_z END AS pfx_z,
        CASE WHEN isfinite(plate_x) THEN plate_x END AS plate_x,
        CASE WHEN isfinite(plate_z) THEN plate_z END AS plate_z
    ),
    c.full_name,
    nullif(regexp_replace(pitch_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
        AS stripped_name,
    coalesce(stripped_name, c.full_name, p.pitch_type) AS resolved_name
FROM pitches p
LEFT JOIN pitch_codes c ON p.pitch_type = c.pitch_type
