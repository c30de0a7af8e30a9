SELECT file_name, row_no, total_charges, coalesce(CASE WHEN coalesce(regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(total_charges) AS DOUBLE) END, 0.0) AS total_charges_value
FROM subscriber_extract
