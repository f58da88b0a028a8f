-- uses: log_records
SELECT seq, mid, ts, is_new FROM flagged
