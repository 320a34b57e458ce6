"""The feed for the customer-success platform: sessions and unused reserved time, ready to export."""
