"""DataFrame-to-DataFrame building blocks of the staging and reporting jobs."""
