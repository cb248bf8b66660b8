"""Domain definitions for the football feed: event types, routing tables, schemas and message templates."""
