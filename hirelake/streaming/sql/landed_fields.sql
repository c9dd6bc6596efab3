-- Each top-level field of each landed record, with the JSON type of its value.
-- uses: landed_records
SELECT source_platform, file_modification_time, field_name, nullif(json_type(record -> field_name), 'NULL') AS json_type
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM (
    SELECT source_platform, file_modification_time, unnest(records) AS record FROM landed_records
))
