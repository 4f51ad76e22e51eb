"""Storage I/O: landing files, CSV seeds, stored tables and scratch space."""
