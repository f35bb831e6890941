"""Graph algorithms built on joins and aggregations, and the trip and zone queries that use them.

Iterative algorithms materialize their state to scratch storage after each iteration. This bounds the
query plan size and limits recomputation after executor loss to one iteration.
"""
