WITH RECURSIVE uses AS (
    SELECT user_id, device_info, count(*) AS rentals
    FROM newest_rentals
    WHERE channel IN ('app', 'corporate') AND user_id <> '' AND device_info <> ''
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS partner
    FROM uses AS a JOIN uses AS b USING (device_info) WHERE a.user_id <> b.user_id
),
reached AS (
    SELECT user_id, partner FROM links
    UNION SELECT reached.user_id, links.partner FROM reached JOIN links ON links.user_id = reached.partner
),
members AS (SELECT user_id, min(partner) AS ring_id FROM reached GROUP BY user_id)
SELECT *
FROM members
JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_riders, count(DISTINCT device_info) AS ring_devices,
        sum(rentals)::BIGINT AS ring_rentals
    FROM members JOIN uses USING (user_id)
    GROUP BY ring_id
) USING (ring_id)
