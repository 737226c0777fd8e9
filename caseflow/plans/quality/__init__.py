"""Data quality audits and repairs for stored cases."""
