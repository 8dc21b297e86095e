"""DataFrame -> DataFrame building blocks. All lazy; none collects rows to the driver."""
