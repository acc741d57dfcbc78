-- The runners that the feed delivers on more than one line.
-- uses: clean_results
WITH lines AS (
    SELECT * FROM clean_results
    WHERE race_id IS NOT NULL AND horse_id IS NOT NULL AND jockey_id IS NOT NULL
), variants AS (
    SELECT race_id, horse_id, count(*) > 1 AS values_differ
    FROM (SELECT DISTINCT * EXCLUDE (source_row) FROM lines)
    GROUP BY ALL
)
SELECT race_id, horse_id, count(*) AS line_count,
       min(source_row) AS first_source_row, max(source_row) AS last_source_row, values_differ
FROM lines JOIN variants USING (race_id, horse_id)
GROUP BY ALL
HAVING count(*) > 1
