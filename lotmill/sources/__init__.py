"""Readers and writers for input tables, CSV deliveries, the warehouse and scratch space."""
