"""Batch jobs that load and maintain the equipment log and its lookups."""
