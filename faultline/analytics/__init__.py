"""Equipment log analytics: failures, reliability, sensor health and relationships between machines."""
