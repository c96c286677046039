"""ETL from source files to curated tables: cleaning, loading, merging and publishing."""
