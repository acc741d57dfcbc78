-- The model-ready rows with the earlier top-3 rate in the same distance band.
-- uses: numbered_runners
SELECT * EXCLUDE (slot, finish_position),
       CASE WHEN distance_m IS NOT NULL THEN avg((finish_position <= 3)::INTEGER) OVER earlier END
           AS distance_band_top3_rate,
       finish_position
FROM numbered_runners
WINDOW earlier AS (
    PARTITION BY horse_id, distance_m IS NULL, least(greatest(floor(distance_m / 200), 4), 13)
    ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
