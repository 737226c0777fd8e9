"""Resolution time and case volume reports."""
