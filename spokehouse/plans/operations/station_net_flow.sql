SELECT
    station_id, moment::DATE AS flow_date, city_zone,
    count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    arrivals - departures AS net_flow,
    (sum(net_flow) OVER (PARTITION BY station_id ORDER BY flow_date))::BIGINT AS running_net_flow
FROM dock_events
JOIN current_stations USING (station_id)
WHERE moment IS NOT NULL
GROUP BY station_id, flow_date, city_zone
