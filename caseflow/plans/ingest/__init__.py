"""Ingesting feed lines and case updates into the stored tables."""
