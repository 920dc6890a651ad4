-- Targeting plus a copy of every row whose id is among the smallest ceil(rows / 100) ids.
WITH n AS (SELECT ceil(count(*) / 100.0)::BIGINT AS n FROM targeting),
chosen AS (SELECT hcp_id FROM (SELECT DISTINCT hcp_id FROM targeting WHERE hcp_id IS NOT NULL) ORDER BY hcp_id
           LIMIT (SELECT n FROM n))
SELECT * FROM targeting
UNION ALL
SELECT t.* FROM targeting t JOIN chosen c ON c.hcp_id = t.hcp_id
