"""End-to-end jobs. Each reads the tables below a root folder and returns a DataFrame."""
