-- Agreement of master and targeting tiers over every id in either source.
WITH tier_map(raw, canon) AS (VALUES ('a','Tier 1'),('tier 1','Tier 1'),('tier1','Tier 1'),('1','Tier 1'),
    ('b','Tier 2'),('tier 2','Tier 2'),('tier2','Tier 2'),('2','Tier 2'),
    ('c','Tier 3'),('tier 3','Tier 3'),('tier3','Tier 3'),('3','Tier 3')),
master AS (
    SELECT hcp_id, hcp_tier FROM (
        SELECT *, row_number() OVER (PARTITION BY hcp_id ORDER BY onboarded_date, loaded_at DESC,
               hcp_full_name, email, specialty, country, territory_id, hcp_tier) AS rn
        FROM prescribers) WHERE rn = 1),
m AS (SELECT master.hcp_id, tm.canon AS tier FROM master LEFT JOIN tier_map tm ON tm.raw = lower(trim(master.hcp_tier))),
t AS (SELECT targeting.hcp_id, tm.canon AS tier FROM targeting LEFT JOIN tier_map tm ON tm.raw = lower(trim(targeting.hcp_tier)))
SELECT m.hcp_id IS NOT NULL AS in_master, t.hcp_id IS NOT NULL AS in_targeting, m.tier AS master_tier,
       t.tier AS targeting_tier, count(*) AS n_prescribers, coalesce(m.tier = t.tier, false) AS agree
FROM m FULL OUTER JOIN t ON m.hcp_id = t.hcp_id
GROUP BY ALL
