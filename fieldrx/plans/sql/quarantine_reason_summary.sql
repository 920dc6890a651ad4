-- Rejected prescriptions per reason and month of the prescription date.
WITH rx AS (SELECT DISTINCT prescription_id, hcp_id, product, prescription_date, quantity, copay_amount FROM prescriptions),
ids AS (SELECT DISTINCT hcp_id FROM prescribers WHERE hcp_id IS NOT NULL),
r AS (
    SELECT rx.prescription_date, rx.quantity, 'null_hcp' AS reason FROM rx WHERE rx.hcp_id IS NULL OR trim(rx.hcp_id) = ''
    UNION ALL
    SELECT rx.prescription_date, rx.quantity, 'orphan_hcp' FROM rx LEFT JOIN ids ON ids.hcp_id = trim(rx.hcp_id)
    WHERE rx.hcp_id IS NOT NULL AND trim(rx.hcp_id) <> '' AND ids.hcp_id IS NULL
    UNION ALL
    SELECT rx.prescription_date, rx.quantity, 'bad_quantity' FROM rx WHERE rx.quantity IS NULL OR rx.quantity NOT BETWEEN 1 AND 60)
SELECT reason, date_trunc('month', prescription_date)::DATE AS month_start, count(*) AS rejected,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM r GROUP BY 1, 2
