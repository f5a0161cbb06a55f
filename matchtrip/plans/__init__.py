"""End-to-end jobs built from the operators: cleaning, itineraries, reports,
quality checks, page extraction, search grids and fare models."""
