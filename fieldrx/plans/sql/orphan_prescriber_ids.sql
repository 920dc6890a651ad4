-- Prescriber ids used by prescriptions but absent from the master.
WITH rx AS (SELECT DISTINCT prescription_id, hcp_id, product, prescription_date, quantity, copay_amount FROM prescriptions),
ids AS (SELECT DISTINCT hcp_id FROM prescribers WHERE hcp_id IS NOT NULL)
SELECT trim(rx.hcp_id) AS hcp_id, count(DISTINCT rx.prescription_id) AS rx_count, coalesce(sum(rx.quantity), 0)::BIGINT AS units,
       min(rx.prescription_date) AS first_date, max(rx.prescription_date) AS last_date
FROM rx LEFT JOIN ids ON ids.hcp_id = trim(rx.hcp_id)
WHERE rx.hcp_id IS NOT NULL AND trim(rx.hcp_id) <> '' AND ids.hcp_id IS NULL
GROUP BY 1
