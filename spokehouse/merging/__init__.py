"""Merge incoming raw rows into the stored tables. Shared by the streaming and incremental batch jobs.

Late-arriving and corrected rows can update records of any age, so no rows are dropped for lateness. Lineage, not
wall-clock time, determines whether a row is new. Rentals and facts are rewritten only for the affected days.
"""
