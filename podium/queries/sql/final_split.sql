-- The 20-feature rows with their label and their side of a split on their own dates.
-- uses: add_race_conditions
WITH days AS (
    SELECT race_date,
           row_number() OVER (ORDER BY race_date) <= greatest(0.75 * count(*) OVER (), 1) AS trains
    FROM add_race_conditions GROUP BY race_date
)
SELECT *, (finish_position <= 3)::INTEGER AS target
FROM add_race_conditions JOIN days USING (race_date)
