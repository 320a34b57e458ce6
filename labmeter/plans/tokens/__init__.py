"""Token billing. Device time, whether used or only reserved, costs one token per minute, rounded up."""
