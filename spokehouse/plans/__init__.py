"""Named queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Queries that maintain persisted tables start from an empty warehouse in the shared scratch folder. The ``.sql``
files next to each module are reference implementations in plain SQL; see :mod:`spokehouse.plans.definitions`.
"""
