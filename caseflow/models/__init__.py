"""Resolution time and case volume models, and their evaluation."""
