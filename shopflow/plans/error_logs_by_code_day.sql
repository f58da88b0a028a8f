-- uses: log_records
SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS error_date,
       CAST(json_extract(j, '$.err.error_code') AS BIGINT) AS error_code,
       count(*) AS records, count(DISTINCT mid) AS devices
FROM records WHERE json_type(j, '$.err.error_code') IN ('BIGINT', 'UBIGINT') GROUP BY 1, 2
