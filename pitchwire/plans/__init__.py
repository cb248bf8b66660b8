"""The business logic as DataFrame transformations, shared by batch queries and streaming jobs."""
