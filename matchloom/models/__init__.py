"""Training, scoring, evaluation and persistence of win prediction models."""
