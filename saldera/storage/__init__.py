"""Storage layer: named tables with atomic overwrites, and shared scratch space."""
