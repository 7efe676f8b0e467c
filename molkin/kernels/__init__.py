"""NumPy routines that run inside tasks, each on one bounded batch or tile of rows."""
