"""DataFrame-to-DataFrame operators: features, KPIs, revenue, statistics and quality checks."""
