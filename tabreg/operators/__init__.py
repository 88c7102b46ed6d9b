"""DataFrame-to-DataFrame building blocks of the regression jobs."""
