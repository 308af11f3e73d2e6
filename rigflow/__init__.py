"""Spark analytics for pool-boiling test rigs.

Sensor logs of a heated-rod boiling rig are turned into validated run tables,
repaired, enriched with physical properties, fitted with a rod heat-conduction
model per run and summarised as a boiling curve, together with step-response
parsing, digitized literature curves and fit-quality reports.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes
with ``DataFrame.transform``; the ``plans`` package wires them into jobs over
a folder of Parquet tables and ``streaming`` keeps the outputs current.
"""

__version__ = "0.1.0"
