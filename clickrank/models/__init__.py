"""Models fitted to log data. Spark runs every pass over the rows; only parameters are collected."""
