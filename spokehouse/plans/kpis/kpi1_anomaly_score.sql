SELECT unnest(overall), * EXCLUDE (overall)
FROM (SELECT (SELECT summary FROM anomaly_summary AS summary) AS overall, * FROM anomaly_by_zone)
