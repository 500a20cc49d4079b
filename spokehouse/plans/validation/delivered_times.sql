-- Every delivered text that spells a time, with that time if it exists.
SELECT DISTINCT text, TRY_CAST(regexp_replace(trim(text, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS moment
FROM (SELECT unnest([start_time, end_time]) AS text FROM raw_rentals)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)? *')
    AND NOT starts_with(trim(text, ' '), '0000')
