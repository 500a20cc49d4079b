SELECT *, row_number() OVER (ORDER BY run_no, bike_id, valid_from) AS sk_bike
FROM (SELECT bike_id, valid_from, if(valid_from < TIMESTAMP '2025-02-15', 1, 2) AS run_no FROM dim_bikes)
