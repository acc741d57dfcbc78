-- The stored scores without failed scorings and repeats.
SELECT DISTINCT *, finish_position <= 3 AS positive, top3_probability > 0.5 AS high
FROM trial_scores
WHERE top3_probability IS NOT NULL
