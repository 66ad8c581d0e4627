"""Table builders and jobs: bronze, silver, gold, reports, quality checks and history."""
