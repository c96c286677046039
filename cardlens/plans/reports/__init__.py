"""Report tables for the card and loan charts, and on-demand totals for the service desk."""
