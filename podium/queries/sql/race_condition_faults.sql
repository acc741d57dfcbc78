-- The model-ready rows without exactly one usable race card, and why.
-- uses: card_matches
SELECT DISTINCT race_id, horse_id, fault, card_count FROM card_matches WHERE fault IS NOT NULL
