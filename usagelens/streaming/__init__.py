"""Structured Streaming forms of the visit load and the per-tenant high-water mark."""
