"""I/O for landed files, stored tables and scratch space."""
