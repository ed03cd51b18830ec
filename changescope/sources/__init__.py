"""Data sources and sinks: declared schemas, input tables, stored tables and scratch space."""
