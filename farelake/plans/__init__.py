"""Pipeline jobs that compose operators to read and write lake tables. Each is safe to rerun."""
