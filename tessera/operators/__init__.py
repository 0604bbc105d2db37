"""DataFrame-to-DataFrame building blocks; each returns a lazy plan for Catalyst to optimise."""
