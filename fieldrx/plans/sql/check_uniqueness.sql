-- Surplus rows per intended key.
SELECT c.*, CASE WHEN c.checked > 0 THEN c.failed / c.checked END AS fail_rate
FROM (
SELECT 'prescribers' AS table_name, 'uniqueness' AS rule, 'hcp_id' AS column_name, count(hcp_id) AS checked, count(hcp_id) - count(DISTINCT hcp_id) AS failed FROM prescribers
UNION ALL SELECT 'prescriptions', 'uniqueness', 'prescription_id', count(prescription_id), count(prescription_id) - count(DISTINCT prescription_id) FROM prescriptions
UNION ALL SELECT 'field_notes', 'uniqueness', 'note_id', count(note_id), count(note_id) - count(DISTINCT note_id) FROM field_notes
UNION ALL SELECT 'targeting', 'uniqueness', 'hcp_id', count(hcp_id), count(hcp_id) - count(DISTINCT hcp_id) FROM targeting
UNION ALL SELECT 'territories', 'uniqueness', 'territory_id', count(territory_id), count(territory_id) - count(DISTINCT territory_id) FROM territories
) c
