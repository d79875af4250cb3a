"""Jobs: each reads the named tables of a data folder, runs an operator chain,
writes what the job is meant to keep, and returns its result table."""
