"""In-game analytics based on per-minute timelines and the event log."""
