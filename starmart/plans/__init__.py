"""The airline warehouse: cleaning, dimensions, facts, reports and jobs."""
