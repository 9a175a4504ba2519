"""Named jobs: each function takes (spark, data_dir) and returns the job's result DataFrame."""
