"""End-to-end jobs. Each takes its input tables and output locations, and is safe to rerun."""
