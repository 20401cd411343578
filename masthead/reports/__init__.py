"""Read-only reports for curators and operators.

Each report is a function of ``(spark, location)``, where ``location`` is a store or a plain
directory of Parquet tables.
"""
