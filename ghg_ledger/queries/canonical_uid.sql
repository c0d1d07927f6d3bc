-- Lateral subquery: the canonical form of the outer column "written", or null.
SELECT CASE WHEN regexp_full_match(hex, '[0-9a-fA-F]{32}') THEN CAST(TRY_CAST(hex AS UUID) AS VARCHAR) END AS canonical
FROM (SELECT replace(trim(replace(replace(written, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS hex)
