"""Models fitted to the readings. Spark aggregates the data; only fixed-size summaries are collected to the driver."""
