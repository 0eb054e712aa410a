"""Batch jobs that read and write a warehouse: land, clean, load, build and refresh."""
