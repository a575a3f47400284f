"""Sinks for stored tables and named files, and the outbox that publishes each record once."""
