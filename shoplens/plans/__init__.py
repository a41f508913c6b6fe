"""End-to-end jobs that read a folder of tables, write their outputs and return a report.

Each job takes an optional output folder. If omitted, the job does a dry run: it writes to a
temporary folder under ``spark.checkpoint.dir`` that lasts until the application ends.
"""
