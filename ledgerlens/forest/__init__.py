"""Isolation forest fitted, applied and explained as Spark jobs.

* :mod:`.sampling` draws each tree's rows with hash priorities (no ``rand()``), so the
  samples do not depend on partitioning.
* :mod:`.model` grows one tree per group with ``applyInPandas`` and scores and explains
  rows with vectorised pandas UDFs over a broadcast copy of the (bounded) forest.
* :mod:`.kernels` holds the NumPy code those tasks run; it imports nothing but NumPy and
  pandas and is shipped to the Python workers by value.
"""
