"""Graph building, ranking, statistics, data-quality checks and models."""
