"""Table-level operators: ``DataFrame -> DataFrame`` building blocks of the jobs."""
