SELECT neighborhood, count(*) AS n_documents,
       row_number() OVER (ORDER BY count(*) DESC, neighborhood)::INT AS sort_order
FROM case_store WHERE neighborhood IS NOT NULL GROUP BY neighborhood
