-- The model-ready rows with counts of earlier runs and has-history flags.
-- uses: numbered_runners
WITH counted AS (
    SELECT * EXCLUDE (slot),
           rank() OVER (PARTITION BY horse_id ORDER BY slot) - 1 AS horse_history_count,
           if(distance_m IS NULL, 0, rank() OVER (PARTITION BY horse_id, distance_m ORDER BY slot) - 1)
               AS distance_history_count,
           if(surface IS NULL, 0, rank() OVER (PARTITION BY horse_id, surface ORDER BY slot) - 1)
               AS surface_history_count,
           rank() OVER (PARTITION BY jockey_id ORDER BY slot) - 1 AS jockey_history_count
    FROM numbered_runners
)
SELECT * EXCLUDE (finish_position),
       (horse_history_count > 0)::INTEGER AS has_previous_race,
       (distance_history_count > 0)::INTEGER AS has_distance_history,
       (surface_history_count > 0)::INTEGER AS has_surface_history,
       finish_position
FROM counted
