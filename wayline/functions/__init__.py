"""Column expressions: time, projection, geometry and text formats."""
