"""Reading and writing the warehouse's raw inputs: bronze trips, landing files, lookups."""
