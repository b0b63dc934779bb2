"""Named jobs: each one a function of (spark, data_dir) returning a DataFrame."""
