"""croplens: crop and climate analytics on Apache Spark.

Cleans crop, greenhouse-gas, climate and rainfall-archive exports, builds a
star-schema warehouse and reports on it. See ``croplens.jobs`` for the
runnable jobs and ``croplens.plans`` for their logic.
"""
