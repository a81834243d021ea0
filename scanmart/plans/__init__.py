"""Query plans: mart loads, reports, analytics and maintenance jobs."""
