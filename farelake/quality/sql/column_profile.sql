-- uses: input_profile
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
), typed AS (
    SELECT
        column_name,
        n_rows,
        cell,
        CASE WHEN data_type IN ('bigint', 'int', 'double') THEN cell::DOUBLE END AS number,
        CASE WHEN data_type = 'timestamp_ntz' THEN cell::TIMESTAMP END AS moment
    FROM input_profile LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    n_rows - count(cell) AS n_null,
    count(*) FILTER (isnan(number)) AS n_nan,
    count(DISTINCT if(number = 0, '0', cell)) FILTER (isnan(number) IS NOT TRUE) AS n_distinct,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM typed
GROUP BY column_name, n_rows
