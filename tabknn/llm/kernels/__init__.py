"""NumPy kernels for the corpus operators. Each processes one bounded-size block; Spark partitions and merges them."""
