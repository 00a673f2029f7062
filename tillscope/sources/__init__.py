"""Data readers and writers. Paths may be any URI supported by a Hadoop file system."""
