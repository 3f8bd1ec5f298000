"""Column expressions. Unparseable values return null instead of failing the job."""
