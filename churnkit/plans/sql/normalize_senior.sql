SELECT file_name, row_no, senior_citizen, CAST(CASE WHEN lower(senior_citizen) = 'yes' THEN 1 ELSE coalesce(TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(senior_citizen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(senior_citizen) AS DOUBLE) END) AS INTEGER), 0) END AS INTEGER) AS senior_flag
FROM subscriber_extract
