-- Rows and units a prescriptions-to-master inner join would add or drop.
WITH d AS (SELECT hcp_id, count(*) AS m FROM prescribers WHERE hcp_id IS NOT NULL GROUP BY hcp_id),
f AS (SELECT p.quantity, d.m FROM prescriptions p LEFT JOIN d ON d.hcp_id = p.hcp_id)
SELECT count(*) AS fact_rows,
       coalesce(sum(quantity), 0)::BIGINT AS fact_units,
       coalesce(sum(m), 0)::BIGINT AS joined_rows,
       coalesce(sum(coalesce(quantity, 0) * m), 0)::BIGINT AS joined_units,
       count(*) FILTER (WHERE m IS NULL) AS dropped_rows,
       coalesce(sum(quantity) FILTER (WHERE m IS NULL), 0)::BIGINT AS dropped_units,
       coalesce(sum(m - 1), 0)::BIGINT AS added_rows,
       coalesce(sum(coalesce(quantity, 0) * (m - 1)), 0)::BIGINT AS added_units
FROM f
