-- uses: opening_pitches
WITH timed AS (
    SELECT * FROM opening_pitches WHERE release_speed > 0
), daily AS (
    SELECT pitcher, pitch_name, game_date, count(*) AS openers, avg(release_speed) AS mean_speed
    FROM timed
    GROUP BY ALL
)
SELECT
    d.*,
    count(t.release_speed) AS baseline_openers,
    avg(t.release_speed) AS baseline_speed,
    d.mean_speed / avg(t.release_speed) AS speed_ratio
FROM daily d
LEFT JOIN timed t
  ON t.pitcher = d.pitcher AND t.pitch_name = d.pitch_name
 AND t.game_date BETWEEN d.game_date - 30 AND d.game_date - 1
GROUP BY d.pitcher, d.pitch_name, d.game_date, d.openers, d.mean_speed
