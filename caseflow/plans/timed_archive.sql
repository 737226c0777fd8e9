-- The archive with each case's days and hours to close.
SELECT *, closed::DATE - opened::DATE AS days, date_diff('second', opened, closed) / 3600 AS hours
FROM case_archive
