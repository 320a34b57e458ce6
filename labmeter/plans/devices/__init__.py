"""Device fleet queries: inventory, health and capacity planning."""
