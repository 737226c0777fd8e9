WITH fresh AS (
    SELECT * FROM case_updates AS own
    WHERE case_id IS NOT NULL AND updated IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM case_updates AS earlier
                      WHERE earlier.case_id = own.case_id AND earlier.update_id < own.update_id
                        AND earlier.updated >= own.updated)
), compared AS (
    SELECT update_id, case_id, updated AS changed_at,
           lag(responsible_agency) OVER arrival AS from_agency, responsible_agency AS to_agency,
           closed IS NOT NULL AND lag(closed) OVER arrival IS NULL AS closes,
           closed IS NULL AND lag(closed) OVER arrival IS NOT NULL AS reopens,
           from_agency IS DISTINCT FROM to_agency AS reassigns
    FROM fresh WINDOW arrival AS (PARTITION BY case_id ORDER BY update_id)
    QUALIFY row_number() OVER arrival > 1
)
SELECT update_id, change_type, case_id, changed_at, from_agency, to_agency
FROM compared UNPIVOT (happens FOR change_type IN (closes AS closed, reopens AS reopened, reassigns AS reassigned))
WHERE happens
