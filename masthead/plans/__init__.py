"""Business rules for the master list, implemented as DataFrame transformations.

Jobs, streams and reports share these functions, so each rule is defined once. Nothing here opens
a store or modifies a table.
"""
