"""File access for input tables, text file deliveries, and output folders."""
