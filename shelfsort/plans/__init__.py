"""End-to-end batch jobs that read input, apply the operators and write output."""
