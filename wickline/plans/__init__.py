"""End-to-end batch jobs. Each takes its input and an output directory, and is safe to rerun."""
