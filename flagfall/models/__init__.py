"""Models fitted to trips: tariffs, durations, tips, demand and anomalies."""
