"""End-to-end batch jobs that read from files and databases, run operators and write results."""
