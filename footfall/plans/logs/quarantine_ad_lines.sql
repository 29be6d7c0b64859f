SELECT message_id, value,
    CASE WHEN value <> '' THEN len(string_split(value, ',')) ELSE 0 END::INT AS field_count,
    CASE WHEN field_count = 0 THEN 'empty'
         WHEN field_count <> 5 THEN 'field_count'
         WHEN NOT regexp_full_match(split_part(value, ',', 1), '\d{1,13}') THEN 'bad_time'
         WHEN NOT regexp_full_match(split_part(value, ',', 4), '-?\d{1,18}') THEN 'bad_user'
         ELSE 'bad_ad' END AS reason
FROM ad_click_log ANTI JOIN clicks USING (message_id)
