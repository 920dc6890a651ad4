-- Values outside their inclusive bounds; NULLs neither checked nor failed.
SELECT c.*, CASE WHEN c.checked > 0 THEN c.failed / c.checked END AS fail_rate
FROM (
SELECT 'prescriptions' AS table_name, 'ranges' AS rule, 'quantity' AS column_name, count(quantity) AS checked,
       count(*) FILTER (WHERE quantity NOT BETWEEN 1 AND 60) AS failed FROM prescriptions
UNION ALL SELECT 'prescriptions', 'ranges', 'prescription_date', count(prescription_date), count(*) FILTER (WHERE prescription_date > DATE '2026-06-30') FROM prescriptions
UNION ALL SELECT 'territories', 'ranges', 'market_penetration', count(market_penetration), count(*) FILTER (WHERE market_penetration NOT BETWEEN 0 AND 1) FROM territories
UNION ALL SELECT 'territories', 'ranges', 'active_reps', count(active_reps), count(*) FILTER (WHERE active_reps < 1) FROM territories
UNION ALL SELECT 'targeting', 'ranges', 'digital_engagement_score', count(digital_engagement_score), count(*) FILTER (WHERE digital_engagement_score NOT BETWEEN 0 AND 100) FROM targeting
) c
