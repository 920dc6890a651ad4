-- Missing values in the columns the field team relies on.
SELECT c.*, CASE WHEN c.checked > 0 THEN c.failed / c.checked END AS fail_rate
FROM (
SELECT 'prescribers' AS table_name, 'completeness' AS rule, 'hcp_full_name' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE hcp_full_name IS NULL OR regexp_matches(hcp_full_name, '^[\s\x{00A0}]*$')) AS failed FROM prescribers
UNION ALL SELECT 'prescribers', 'completeness', 'email', count(*), count(*) FILTER (WHERE email IS NULL OR regexp_matches(email, '^[\s\x{00A0}]*$')) FROM prescribers
UNION ALL SELECT 'prescriptions', 'completeness', 'hcp_id', count(*), count(*) FILTER (WHERE hcp_id IS NULL OR regexp_matches(hcp_id, '^[\s\x{00A0}]*$')) FROM prescriptions
UNION ALL SELECT 'field_notes', 'completeness', 'hcp_id', count(*), count(*) FILTER (WHERE hcp_id IS NULL OR regexp_matches(hcp_id, '^[\s\x{00A0}]*$')) FROM field_notes
UNION ALL SELECT 'field_notes', 'completeness', 'note_text', count(*), count(*) FILTER (WHERE NOT (note_text IS NOT NULL AND NOT regexp_matches(note_text, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{2028}\x{2029}\x{1680}\x{0085}\x{001C}-\x{001F}]*$'))) FROM field_notes
UNION ALL SELECT 'targeting', 'completeness', 'digital_engagement_score', count(*), count(*) FILTER (WHERE digital_engagement_score IS NULL) FROM targeting
) c
