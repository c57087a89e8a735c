"""Read-only trip analytics: revenue, route, fleet and zone network reports."""
