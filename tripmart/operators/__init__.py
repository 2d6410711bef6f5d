"""DataFrame -> DataFrame operators of the warehouse: staging, cleaning, marts, checks."""
