"""Plans: jobs that read tables, compose operators and store results."""
