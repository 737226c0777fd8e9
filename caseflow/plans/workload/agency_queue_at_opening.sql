WITH cases AS (
    SELECT record_id, responsible_agency, opened, closed FROM case_archive
    WHERE responsible_agency IS NOT NULL AND opened IS NOT NULL AND (closed IS NULL OR closed >= opened)
)
SELECT own.record_id, responsible_agency,
       count(*) FILTER (other.opened < own.opened
                        AND (other.closed IS NULL OR other.closed > own.opened)) AS queue_length,
       count(*) FILTER (other.closed >= own.opened - INTERVAL 168 HOUR
                        AND other.closed < own.opened) AS closed_last_week
FROM cases AS own JOIN cases AS other USING (responsible_agency)
GROUP BY ALL
