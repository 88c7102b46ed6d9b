"""Column expressions shared by the jobs; all of them run JVM-side."""
