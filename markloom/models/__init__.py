"""Multi-pass model fitting. Each pass is a Spark aggregation; the driver collects only a fixed number of sums."""
