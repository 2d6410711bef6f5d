"""Multi-step plans: table writes, the incremental fact, the warehouse refresh."""
