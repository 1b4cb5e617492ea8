"""Batch and streaming analytics for the event logs of an online book shop.

``plans`` defines the shop's jobs. They are built from the job-independent ``sources``,
``functions``, ``operators``, ``sinks`` and ``streaming`` packages.
"""
