"""Reports on channels, journeys and audiences, and data-driven attribution models."""
