"""Reports, views, audits and whole jobs over the flight star schema."""
