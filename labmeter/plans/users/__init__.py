"""User analytics: identity and access, activity and retention, and booking delegation."""
