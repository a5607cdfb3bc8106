SELECT l.*, m.old_code IS NOT NULL AS is_pre_merger_code, m.successor_code AS successor_org_code
FROM {{kept_lines}} l LEFT JOIN provider_mergers m ON m.old_code = l.provider_code
