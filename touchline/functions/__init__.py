"""Column expressions that parse raw match text. Malformed values become null instead of failing the job."""
