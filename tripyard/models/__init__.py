"""Statistical models of fares, trip durations, tips and demand."""
