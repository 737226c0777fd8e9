"""Map extracts and spatial analyses of cases."""
