"""Reports for tenant administrators. A single run produces the report for every tenant."""
