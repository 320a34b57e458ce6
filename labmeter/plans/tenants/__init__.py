"""The hosted tenants: which are exported, how their deliveries went, and how they use the lab."""
