"""Training set preparation, model training, scoring and recommendations based on stored matches."""
