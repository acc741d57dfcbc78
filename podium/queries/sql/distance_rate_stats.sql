-- The exact-distance rate beside the distance-band rate.
-- uses: add_distance_band_rate
WITH stats AS (
    SELECT if(feature = 'distance_top3_rate', 'Existing', 'Experimental') AS version, feature,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value,
           count(*) - count(x) AS missing_count, 1 - count(x) / count(*) AS missing_rate
    FROM add_distance_band_rate
         UNPIVOT INCLUDE NULLS (x FOR feature IN (distance_top3_rate, distance_band_top3_rate))
    GROUP BY feature
)
SELECT *, (SELECT missing_rate FROM stats WHERE version = 'Existing') - missing_rate
              AS missing_rate_improvement_points
FROM stats
