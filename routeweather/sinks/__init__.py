"""Writers: staged CSV, partitioned Parquet and typed warehouse tables."""
