"""Trip reports. Inputs must have a `service_name` column and, for monthly reports, `month_no`.

Each report aggregates trips first, then computes shares, ranks and zone name lookups on the result,
whose size scales with the number of providers, days and zones rather than the number of trips.
"""
