SELECT record_id, case_id, opened, category,
       row_number() OVER (ORDER BY opened DESC NULLS LAST, record_id) AS sort_order
FROM {{typed_store}}
