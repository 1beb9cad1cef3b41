-- uses: run_details
SELECT * FROM run_details QUALIFY run_date = max(run_date) OVER (PARTITION BY pitcher)
