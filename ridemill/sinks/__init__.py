"""Writers for plain folders, partitioned datasets and warehouse tables."""
