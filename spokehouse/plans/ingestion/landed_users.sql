-- The raw rows that the landed files of this feed give.
SELECT
    cells[1] AS user_id, cells[2] AS customer_name, cells[3] AS dob, cells[4] AS gender, cells[5] AS email,
    cells[6] AS phone, cells[7] AS address, cells[8] AS city, cells[9] AS state, cells[10] AS region,
    cells[11] AS kyc_status, cells[12] AS registration_date, cells[13] AS is_student,
    cells[14] AS corporate_id,
    TIMESTAMP '2025-03-01' AS _loaded_at, _source_file, _row_number
FROM data_lines
WHERE feed = 'users' AND cells IS NOT NULL AND overflow IS NULL
