-- Row count of each raw table.
SELECT 'prescribers' AS tbl, count(*) AS row_count FROM prescribers
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'territories', count(*) FROM territories
UNION ALL SELECT 'targeting', count(*) FROM targeting
UNION ALL SELECT 'field_notes', count(*) FROM field_notes
