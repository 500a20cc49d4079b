-- Every delivered position that has two pieces which both begin with a finite number.
SELECT DISTINCT text, degrees[1] AS lat, degrees[2] AS lon
FROM (
    SELECT text, [
        TRY_CAST(regexp_extract(piece, '^[\s\v\pZ\x{85}\x{FEFF}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE)
        FOR piece IN string_split(text, ',')
    ] AS degrees
    FROM (SELECT trim(unnest([start_gps, end_gps]), ' ') AS text FROM raw_rentals)
)
WHERE len(degrees) = 2 AND isfinite(degrees[1]) AND isfinite(degrees[2])
