"""Models trained on stored events. Each takes a run date and trains only on events before that date."""
