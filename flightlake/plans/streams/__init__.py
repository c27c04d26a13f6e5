"""Results of the streaming jobs."""
