SELECT unnest(overall), * EXCLUDE (overall, plans), unnest(plans, recursive := true)
FROM (
    SELECT
        *,
        (SELECT summary FROM engagement_summary AS summary) AS overall,
        (SELECT list(plan) FROM engagement_by_plan AS plan) AS plans
    FROM engagement_by_region
)
