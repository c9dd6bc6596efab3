-- uses: landed_fields
SELECT source_platform, field_name,
    CASE
        WHEN bool_and(json_type = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(json_type = 'ARRAY') THEN 'array'
        WHEN bool_and(json_type = 'OBJECT') THEN 'struct'
        WHEN bool_and(json_type IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(json_type) AS value_count
FROM landed_fields GROUP BY ALL
