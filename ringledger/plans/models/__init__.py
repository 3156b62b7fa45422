"""Statistical models of outcomes, durations, volume and behaviour."""
