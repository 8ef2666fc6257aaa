"""Data quality audits. They report issues without affecting which trips are considered valid."""
