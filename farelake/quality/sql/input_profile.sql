WITH columns AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no, lower(column_type) AS type
    FROM (DESCRIBE SELECT * FROM raw_trips)
)
SELECT
    column_name,
    column_no,
    CASE type
        WHEN 'varchar' THEN 'string'
        WHEN 'timestamp' THEN 'timestamp_ntz'
        WHEN 'integer' THEN 'int'
        ELSE type
    END AS data_type,
    (SELECT count(*) FROM raw_trips) AS n_rows,
    count(*) OVER ()::INT AS n_columns
FROM columns
