"""Model training, evaluation and scoring."""
