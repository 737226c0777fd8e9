"""The daily pipeline, from raw feed records in the landing zone to a trained model."""
