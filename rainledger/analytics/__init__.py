"""Read-only analyses: data quality, climate statistics, maps, storms and forecasts."""
