"""Business jobs, each a DataFrame plan over the shop extracts."""
