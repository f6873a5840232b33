"""External scoring service integration: batching, requests, response parsing and monitoring."""
