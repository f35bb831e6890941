"""Batch jobs that load trip deliveries through the raw and processed zones into the warehouse."""
