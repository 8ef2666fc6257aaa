"""Structured Streaming implementations of the raw load, the validity split and the marts."""
