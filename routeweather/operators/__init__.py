"""DataFrame-to-DataFrame operators of the flight and weather jobs."""
