-- uses: log_records
SELECT claimed_is_new AS claimed, is_new, count(*) AS records FROM flagged GROUP BY 1, 2
