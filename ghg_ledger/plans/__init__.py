"""Jobs that read from and write to the warehouse. Each is safe to rerun after an interruption."""
