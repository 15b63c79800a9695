"""Storage layer: readers, writers, directory layout and catalog registration."""
