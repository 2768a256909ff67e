"""NumPy and Arrow kernels that process one bounded batch of rows. The operators control how rows are batched."""
