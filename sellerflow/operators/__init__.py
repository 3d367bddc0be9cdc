"""DataFrame-to-DataFrame building blocks of the seller jobs."""
