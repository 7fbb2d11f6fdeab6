"""Jobs: each reads the tables of one folder and returns a DataFrame."""
