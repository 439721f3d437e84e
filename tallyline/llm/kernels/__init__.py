"""NumPy and Arrow routines that the operators run inside tasks, each on a piece of bounded size."""
