"""DataFrame operators, parameterized by key and measure columns so they work on any set of time series."""
