"""Snapshot history analytics: growth over time, channel portfolios, entity resolution and estimates."""
