"""Reading raw data with explicit schemas, and writing results and intermediate tables."""
