"""Reading raw telemetry and landed files, and publishing results."""
