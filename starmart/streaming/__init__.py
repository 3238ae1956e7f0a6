"""Structured Streaming versions of the loads and reports.

Every job keeps its progress (offsets and operator state) in a checkpoint
folder, so a stopped stream restarts where it left off. Outputs are written
so that a restart neither loses nor repeats rows:

* append-only results use Spark's file sink, which commits each micro-batch
  exactly once;
* running aggregates and id-stamped fact rows go through ``foreachBatch``
  into a table partitioned by micro-batch id, written with dynamic
  partition overwrite: a batch replayed after a failure replaces exactly
  the partition its first attempt wrote.
"""
