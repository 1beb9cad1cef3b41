-- The sequenced pitch rows of every outing in the feed.
-- uses: placed_pitches
WITH taken AS (SELECT *, 0 AS scope FROM placed_pitches)
SELECT * FROM ${sequenced_rows}
