"""Input readers and the partitioned tables that jobs write."""
