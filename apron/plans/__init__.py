"""Batch jobs.

Each job is a function ``run_<name>(spark, input_dir, ...)`` that returns its result. Jobs that
write output take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Reusable transformation logic is exposed as a function ``<name>`` in the same module.
"""
