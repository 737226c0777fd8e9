SELECT *, row_number() OVER (ORDER BY avg_cases DESC, opened_month)::INT AS sort_order
FROM (SELECT month(opened)::INT AS opened_month,
             round(10 * count(case_id) / count(DISTINCT year(opened))) / 10 AS avg_cases
      FROM case_archive WHERE opened IS NOT NULL GROUP BY ALL)
