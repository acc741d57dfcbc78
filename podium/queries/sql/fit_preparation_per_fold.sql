-- The fill values, centres, scales and category counts of the 16 base features in each fold.
-- uses: learned_preparation
SELECT * FROM learned_preparation
WHERE fold > 0
  AND feature NOT IN ('racecourse', 'field_size', 'race_class_name', 'relative_horse_number')
