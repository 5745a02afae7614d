"""DataFrame-to-DataFrame building blocks of the batch jobs."""
