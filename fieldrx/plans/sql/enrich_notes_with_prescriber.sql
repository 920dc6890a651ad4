-- Every note row with the prescriber's display name and specialty, or defaults.
WITH master AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hcp_id ORDER BY onboarded_date, loaded_at DESC,
               hcp_full_name, email, specialty, country, territory_id, hcp_tier) AS rn
        FROM prescribers) WHERE rn = 1)
SELECT n.note_id, n.hcp_id,
       CASE WHEN m.hcp_full_name IS NULL OR regexp_matches(m.hcp_full_name, '^[\s\x{00A0}]*$') THEN 'the HCP' ELSE trim(m.hcp_full_name) END AS display_name,
       CASE WHEN m.hcp_full_name IS NULL OR regexp_matches(m.hcp_full_name, '^[\s\x{00A0}]*$') THEN 'general practice' ELSE lower(m.specialty) END AS specialty
FROM field_notes n LEFT JOIN master m ON m.hcp_id = n.hcp_id
