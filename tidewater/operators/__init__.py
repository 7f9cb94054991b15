"""DataFrame-to-DataFrame operators: cleaning, KPIs, reports, merges, state."""
