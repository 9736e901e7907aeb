"""Storage access for the archive, the landing zone and the lakehouse tables."""
