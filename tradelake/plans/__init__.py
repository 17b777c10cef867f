"""Jobs that load and rebuild the warehouse. Each is safe to interrupt at any point and rerun."""
