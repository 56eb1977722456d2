"""End-to-end jobs and the named queries built on them.

Every query function takes ``(spark, root)``, where ``root`` is a folder of
``<table>.parquet`` tables, and returns a DataFrame. Jobs that write files
write into a fresh folder under the session's checkpoint root.
"""
