"""The domain layer: cleaning, weather, lookups, enrichment, reports, quality and builds."""
