SELECT array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS road_type,
       count(*) AS n_spellings, CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT road_type, count(*) AS n FROM crash_people GROUP BY road_type)
GROUP BY array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '')
