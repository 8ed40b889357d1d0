"""Domain plans: feature families, data-quality reports, models, scoring and jobs."""
