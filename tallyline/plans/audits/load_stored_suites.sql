WITH lists AS (
    SELECT task, target_table, if(json_valid(suite_json), suite_json, NULL)::JSON -> 'expectations' AS entries
    FROM check_suites
),
entries AS (
    SELECT task, target_table, unnest(range(json_array_length(entries)::BIGINT))::INTEGER AS seq,
           unnest(json_extract(entries, '$[*]')) AS entry
    FROM lists
    WHERE json_type(entries) = 'ARRAY' AND list_distinct(json_type(entries, '$[*]')) = ['OBJECT']
),
arguments AS (
    SELECT *, entry -> 'kwargs' AS kwargs, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers FROM entries
)
SELECT task, seq, target_table,
       if(json_type(entry, 'expectation_type') = 'VARCHAR', entry ->> 'expectation_type', NULL) AS expectation_type,
       CASE
           WHEN json_type(kwargs, 'column') = 'VARCHAR' THEN kwargs ->> 'column'
           WHEN list_distinct(json_type(kwargs, '$.column_list[*]')) = ['VARCHAR']
               THEN array_to_string(kwargs ->> '$.column_list[*]', ',')
           ELSE ''
       END AS target,
       if(json_type(kwargs, 'type_') = 'VARCHAR', kwargs ->> 'type_', NULL) AS type_name,
       if(json_type(kwargs, 'value') IN numbers AND TRY_CAST(kwargs ->> 'value' AS DOUBLE) % 1 = 0,
          TRY_CAST(kwargs ->> 'value' AS BIGINT), NULL) AS expected_rows,
       if(json_type(kwargs, 'min_value') IN numbers, TRY_CAST(kwargs ->> 'min_value' AS DOUBLE), NULL) AS min_value,
       if(json_type(kwargs, 'max_value') IN numbers, TRY_CAST(kwargs ->> 'max_value' AS DOUBLE), NULL) AS max_value,
       (kwargs -> 'strict_min')::VARCHAR IS NOT DISTINCT FROM 'true' AS strict_min,
       (kwargs -> 'strict_max')::VARCHAR IS NOT DISTINCT FROM 'true' AS strict_max,
       if(json_type(kwargs, 'order_by') = 'VARCHAR', kwargs ->> 'order_by', NULL) AS order_by
FROM arguments
