"""schemescope: regulatory returns of pension schemes, validated, staged and scored on Spark.

The package turns the inbox of a pension regulator (uploaded workbooks and CSV
extracts) into validated, versioned batches, scores every registered scheme and
trustee on key risk indicators, computes financial statistics and publishes the
results to a star schema. Every step is a DataFrame transformation, so one plan
covers all entities and the number of Spark jobs does not grow with them.
"""

__version__ = "0.1.0"
