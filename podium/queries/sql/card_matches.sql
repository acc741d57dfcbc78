-- Every model-ready row beside each of its distinct cleaned cards, and its fault if it has one.
WITH cards AS (
    SELECT DISTINCT race_id, horse_id, field_size, horse_number, true AS is_card,
           nullif(regexp_replace(COLUMNS(['racecourse', 'race_class_name']),
                                 '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g'), '')
    FROM race_cards
), matched AS (
    SELECT *, count(is_card) OVER (PARTITION BY race_id, horse_id) AS card_count
    FROM runner_features LEFT JOIN cards USING (race_id, horse_id)
)
SELECT * EXCLUDE (is_card),
       CASE WHEN card_count = 0 THEN 'no_card'
            WHEN card_count > 1 THEN 'several_cards'
            WHEN racecourse IS NULL OR race_class_name IS NULL
                 OR field_size IS NULL OR horse_number IS NULL THEN 'missing_value'
            WHEN field_size <= 0 THEN 'bad_field_size'
            WHEN gate_number IS DISTINCT FROM horse_number THEN 'gate_mismatch' END AS fault
FROM matched
