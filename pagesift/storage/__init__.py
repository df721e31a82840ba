"""Access to the cluster's shared storage."""
