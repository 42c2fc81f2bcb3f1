"""DataFrame -> DataFrame operators: quality flags, cleaning jobs, marts and reports."""
