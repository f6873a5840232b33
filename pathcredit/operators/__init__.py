"""DataFrame building blocks: journeys, credit models, feeds and the channel report."""
