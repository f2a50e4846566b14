"""postpulse: sentiment analytics over feeds of short social posts, on Spark.

Jobs parse raw feed records, clean post texts, tag each post with a subject,
score it on a five-point scale from its longest sentence, and produce counts,
scored CSV exports and per-subject reports, in batch and as Structured
Streaming queries. See the README for the job list.
"""
