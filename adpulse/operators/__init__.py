"""DataFrame-to-DataFrame operators.  None of them creates a session or reads
a path; column names and thresholds are parameters."""
