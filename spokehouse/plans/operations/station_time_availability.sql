WITH opened AS (
    SELECT station_id, capacity, (
        SELECT bikes_docked FROM station_stock AS stock
        WHERE trim(stock.station_id, ' ') = station.station_id
            AND counted_at <= TIMESTAMP '2025-02-01' AND bikes_docked NOTNULL
        ORDER BY counted_at DESC, bikes_docked DESC LIMIT 1
    ) AS opening_stock
    FROM current_stations AS station
),
spells AS (
    SELECT
        station_id,
        sum(sum(change)) OVER onwards AS stock,
        date_diff('second', moment, lead(moment, 1, TIMESTAMP '2025-03-01') OVER onwards) AS seconds
    FROM (
        SELECT station_id, date_trunc('second', moment) AS moment, change
        FROM dock_events WHERE moment >= TIMESTAMP '2025-02-01' AND moment < TIMESTAMP '2025-03-01'
        UNION ALL SELECT station_id, TIMESTAMP '2025-02-01', opening_stock FROM opened
    )
    GROUP BY station_id, moment
    WINDOW onwards AS (PARTITION BY station_id ORDER BY moment)
)
SELECT
    opened.*,
    sum((stock < 1)::INT * seconds)::BIGINT AS empty_seconds,
    sum((stock >= 1 AND stock >= capacity)::INT * seconds)::BIGINT AS full_seconds,
    sum((stock >= 1 AND stock < capacity)::INT * seconds)::BIGINT AS available_seconds,
    ((20000 * available_seconds + 2419200) // (2 * 2419200) * 0.01)::DECIMAL(5, 2) AS availability_pct
FROM opened
LEFT JOIN spells ON spells.station_id = if(opening_stock NOTNULL AND capacity NOTNULL, opened.station_id, NULL)
GROUP BY opened.station_id, capacity, opening_stock
