-- The saved models that have exactly the 20 final features, in order.
SELECT * FROM saved_models
WHERE feature_columns = [
    'age', 'distance_m', 'gate_number', 'carried_weight', 'horse_weight', 'weight_change',
    'days_since_last', 'starts_last_180d', 'avg_finish_last3', 'top3_rate_last5',
    'distance_top3_rate', 'surface_top3_rate', 'jockey_top3_rate', 'sex', 'surface',
    'track_condition', 'racecourse', 'field_size', 'race_class_name', 'relative_horse_number']
