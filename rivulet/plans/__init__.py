"""Jobs: each is a function of (spark, data folder) that returns a DataFrame."""
