"""Models trained on trip data. Each aggregates the trips into sufficient statistics and is fitted on those."""
