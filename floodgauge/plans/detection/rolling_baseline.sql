SELECT * FROM baselines
