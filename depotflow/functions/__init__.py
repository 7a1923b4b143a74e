"""Column-level building blocks: rounding, statistics, inventory formulas and series kernels."""
