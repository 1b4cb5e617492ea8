"""The shop's jobs, organized into one package per domain.

Every job has an entry point that takes ``(spark, data_dir)``, runs on the tables in ``data_dir``
and returns the result. Jobs that persist data also take ``home``, the directory for outputs and
checkpoints. It defaults to a temporary directory that is removed when the application exits.

The ``<job>.sql`` file next to each job's code defines the same result in plain DuckDB SQL. Jobs
never execute these queries; they serve as documentation and as reference implementations for tests.
"""
