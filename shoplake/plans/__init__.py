"""Jobs that compose operators to read from and write to a ``Warehouse``.

Every job is idempotent: rerunning it after an interruption or failure completes the load without duplicates.
"""
