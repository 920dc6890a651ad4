-- Targeting with reproducible keyed-hash defects: NULL priority, score -1, tier label tier1.
SELECT hcp_id,
       CASE WHEN (1 + ('0x' || substr(md5('42:targeting.priority.null:' || hcp_id), 1, 8))::BIGINT % 100) <= 5 THEN NULL ELSE priority END AS priority,
       CASE WHEN (1 + ('0x' || substr(md5('42:targeting.hcp_tier.bad:' || hcp_id), 1, 8))::BIGINT % 100) <= 10 THEN 'tier1' ELSE hcp_tier END AS hcp_tier,
       CASE WHEN (1 + ('0x' || substr(md5('42:targeting.digital_engagement_score.bad:' || hcp_id), 1, 8))::BIGINT % 100) <= 3 THEN -1 ELSE digital_engagement_score END AS digital_engagement_score,
       high_priority_obesity, high_priority_diabetes
FROM targeting
