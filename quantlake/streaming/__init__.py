"""Structured Streaming jobs: bar ingest, live prices, tick bars, news dedup and
ingest, running sentiment, article rates and the update feed.

Every job writes through ``foreachBatch`` into folders keyed by the batch id
(overwritten when a batch is replayed), so a restart from the checkpoint or a
replayed batch never duplicates rows.  Each streaming job has a batch twin in
``quantlake.operators`` that states the same result.
"""
