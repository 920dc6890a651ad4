-- Foreign keys that match no parent row.
SELECT c.*, CASE WHEN c.checked > 0 THEN c.failed / c.checked END AS fail_rate
FROM (
WITH ids AS (SELECT DISTINCT hcp_id FROM prescribers), tids AS (SELECT DISTINCT territory_id FROM territories)
SELECT 'prescriptions' AS table_name, 'references' AS rule, 'hcp_id' AS column_name, count(c.hcp_id) AS checked,
       count(*) FILTER (WHERE c.hcp_id IS NOT NULL AND ids.hcp_id IS NULL) AS failed
FROM prescriptions c LEFT JOIN ids ON ids.hcp_id = c.hcp_id
UNION ALL SELECT 'field_notes', 'references', 'hcp_id', count(c.hcp_id), count(*) FILTER (WHERE c.hcp_id IS NOT NULL AND ids.hcp_id IS NULL)
FROM field_notes c LEFT JOIN ids ON ids.hcp_id = c.hcp_id
UNION ALL SELECT 'targeting', 'references', 'hcp_id', count(c.hcp_id), count(*) FILTER (WHERE c.hcp_id IS NOT NULL AND ids.hcp_id IS NULL)
FROM targeting c LEFT JOIN ids ON ids.hcp_id = c.hcp_id
UNION ALL SELECT 'prescribers', 'references', 'territory_id', count(c.territory_id), count(*) FILTER (WHERE c.territory_id IS NOT NULL AND tids.territory_id IS NULL)
FROM prescribers c LEFT JOIN tids ON tids.territory_id = c.territory_id
) c
