"""pitwall: incremental loading and motor-racing analytics on Spark.

Raw feeds come in dated deliveries; ``pitwall.plans`` turns them into typed,
partitioned processed tables, a wide race results table, season standings and
dominance reports. ``pitwall.streaming`` runs the same loads as Structured
Streaming queries.
"""
