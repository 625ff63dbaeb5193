"""DataFrame-to-DataFrame operators: SILVER, GOLD, health, status, quality."""
