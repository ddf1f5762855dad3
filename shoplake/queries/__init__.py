"""Ready-made runs of the jobs and reports, each a function of a session and an input folder.

Those that write use a new warehouse in the cluster's shared scratch folder and return what they stored, so
they are safe to try on any input and show how the jobs are called. Beside each module, ``*_sql.py`` states
the same results in DuckDB SQL for the tests.
"""
