"""Building, refreshing and inspecting the feature table."""
