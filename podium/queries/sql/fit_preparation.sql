-- The fill values, centres, scales and category counts of the 20 final features.
-- uses: learned_preparation
SELECT * EXCLUDE (fold) FROM learned_preparation WHERE fold = 0
