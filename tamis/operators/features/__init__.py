"""Feature preprocessing. Each step is fitted on training data and can be applied to new data."""
