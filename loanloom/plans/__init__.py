"""Batch jobs: functions of `(spark, source_dir)` that wire warehouse tables to operators.

Each job has a reference query alongside it, `<job>.sql`, which the tests use to verify its output.
"""
