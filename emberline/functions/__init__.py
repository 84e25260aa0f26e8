"""Column expressions for timestamps, geometry, file names, numbers and pixels."""
