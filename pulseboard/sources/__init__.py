"""Readers for the event logs and other inputs, and the tables jobs write."""
