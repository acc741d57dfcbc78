-- The model-ready rows that have exactly one usable race card, with its conditions.
-- uses: card_matches
SELECT * EXCLUDE (racecourse, field_size, race_class_name, horse_number, card_count, fault,
                  finish_position),
       racecourse, field_size::DOUBLE AS field_size, race_class_name,
       horse_number / field_size AS relative_horse_number, finish_position
FROM card_matches
WHERE fault IS NULL
