SELECT road_type AS raw_road_type, array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS road_type FROM (SELECT DISTINCT road_type FROM crash_people)
