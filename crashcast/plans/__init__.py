"""Composed jobs.

Each job function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame; jobs that write (models, topics,
state tables) also write to the session's shared work folder.
"""
