"""Read raw inputs, parse them into typed tables, and write results."""
