"""Query plans: city models, monthly models, dashboard views, grid reports and jobs."""
