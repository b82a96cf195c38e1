"""Match-level and player-level metrics, and game validation rules."""
