"""agora: question-and-answer forum analytics on Apache Spark.

The forum is five tables (users, questions, replies, question_followers,
question_likes) plus two incoming edit batches (user_saves, question_saves).
Every operator takes and returns Spark DataFrames and is written with built-in
DataFrame operations so Catalyst can prune columns, push filters into the
Parquet scan and pick join strategies at run time.

Package layout:

- ``agora.sources``: declared schemas, table reading, snapshot folders.
- ``agora.functions``: column helpers (UTC days, key sets, text checks,
  ranked top-n, sequential ids).
- ``agora.operators``: the forum operators, DataFrame in, DataFrame out.
- ``agora.plans``: runnable jobs of ``(spark, path, ...)`` that read a folder of
  forum tables and return a DataFrame.
- ``agora.streaming``: Structured Streaming jobs over arriving files.
"""

from agora.sources.tables import Forum

__all__ = ["Forum"]
