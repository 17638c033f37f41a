"""DataFrame-to-DataFrame building blocks of the status jobs."""
