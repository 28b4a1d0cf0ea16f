"""Server health monitoring based on sensor readings and server logs."""
