"""Storage I/O for the publisher, landing zone, stored tables and catalog."""
