"""NumPy kernels that operate on bounded chunks of data within a single task."""
