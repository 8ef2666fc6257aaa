"""Reports on the trip fact table for fleet operators and city planners."""
