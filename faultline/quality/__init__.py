"""Data quality reports on dropped, duplicate and invalid records in the logs and lookups that feed the equipment log."""
