"""Column expressions shared by the jobs, all made of Spark built-ins so they
stay inside whole-stage code generation."""
