"""Data quality checks for input tables, uploaded journeys and stored credit."""
