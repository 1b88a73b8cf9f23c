"""Jobs: validation, staging, register copy, rules, scoring and publishing.

Each job is a function of a Spark session, the input tables and an output
root in shared storage. Jobs write their tables and return the DataFrame of
their main result, read back from what they wrote where that matters.
"""
