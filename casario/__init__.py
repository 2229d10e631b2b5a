"""Spark jobs that turn captured property-portal pages into listing tables and market metrics."""
