"""DataFrame -> DataFrame building blocks for the football and odds jobs."""
