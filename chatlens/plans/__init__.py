"""End-to-end jobs over a folder of tables.

Each public function takes ``(spark, base_dir)`` -- the folder or URI holding
``chat_messages.parquet`` and the other tables -- and returns a lazy DataFrame.
Functions named ``write_*`` also write their result where a job's output is a
file or table.
"""
