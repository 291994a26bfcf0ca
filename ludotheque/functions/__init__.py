"""Column expressions shared by the jobs.  All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""
