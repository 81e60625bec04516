SELECT DISTINCT * FROM load_runs
