-- Every distinct feed line, typed and with its race date and key.
WITH trimmed AS (
    SELECT DISTINCT source_row,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (source_row, received_at)),
                                 '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g'), '')
    FROM race_results
), cells AS (
    SELECT source_row, field, try_cast(text AS DOUBLE) AS number
    FROM trimmed UNPIVOT (text FOR field IN (
        year_2digit, month, day, meeting_round, meeting_day, race_number, finish_position, age,
        distance_m, horse_number, carried_weight, horse_weight, field_size, race_status_code))
    WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(text AS DOUBLE))
), parsed AS (
    SELECT source_row,
           map_from_entries(list((field, number))) AS numbers,
           map_from_entries(list((field, CASE WHEN number BETWEEN 0 AND 99 AND number = floor(number)
                                              THEN number::INTEGER END))) AS wholes
    FROM cells GROUP BY source_row
), dated AS (
    SELECT *, try_cast((2000 + wholes['year_2digit']) || '-' || wholes['month'] || '-' || wholes['day']
                       AS DATE) AS race_date
    FROM trimmed LEFT JOIN parsed USING (source_row)
)
SELECT source_row,
       'R' || strftime(race_date, '%Y%m%d')
           || '_' || regexp_replace(racecourse, '[\pZ\x09-\x0d\x85]', '', 'g')
           || printf('_%02d_%02d_%02d', wholes['meeting_round'], wholes['meeting_day'],
                     wholes['race_number']) AS race_id,
       race_date, racecourse,
       wholes['meeting_round'] AS meeting_round,
       wholes['meeting_day'] AS meeting_day,
       wholes['race_number'] AS race_number,
       race_class_name, horse_id, horse_name, jockey_id,
       CASE WHEN sex IN ('セ', 'セン') THEN 'せん' ELSE sex END AS sex,
       CASE surface WHEN 'ダ' THEN 'ダート' ELSE surface END AS surface,
       CASE track_condition WHEN '稍' THEN '稍重' WHEN '不' THEN '不良'
            ELSE track_condition END AS track_condition,
       numbers['age'] AS age,
       numbers['distance_m'] AS distance_m,
       numbers['horse_number'] AS gate_number,
       numbers['carried_weight'] AS carried_weight,
       CASE WHEN numbers['horse_weight'] > 0 THEN numbers['horse_weight'] END AS horse_weight,
       numbers['field_size'] AS field_size,
       wholes['finish_position'] AS finish_position,
       coalesce(numbers['race_status_code'] = 0 AND wholes['finish_position'] > 0, false)
           AS valid_result
FROM dated
