"""User-level jobs: star-schema builders, reports, quality checks, refreshes."""
