-- uses: opening_pitches
WITH seen AS (
    SELECT *, (pitch_result IN ('swinging_strike', 'foul', 'hit_into_play'))::INT AS swung
    FROM opening_pitches
), tops AS (
    SELECT batter, p_throws, first(pitch_name ORDER BY thrown DESC, pitch_name) AS top_pitch
    FROM (SELECT batter, p_throws, pitch_name, count(*) AS thrown FROM seen GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    batter, p_throws,
    count(*) AS openers,
    count(DISTINCT pitcher) AS pitchers,
    top_pitch,
    avg((pitch_name = top_pitch)::INT) AS top_share,
    avg(swung) AS swing_rate,
    avg(swung) FILTER (pitch_name = top_pitch) AS top_pitch_swing_rate
FROM seen
JOIN tops USING (batter, p_throws)
GROUP BY ALL
