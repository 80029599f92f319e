"""Models trained on the log: demand, hourly activity segments, inactivity, volume and outliers."""
