"""starmart: a Spark-native music-streaming warehouse.

Turns raw JSON song files and application-log lines into typed staging
tables, builds a star schema (songplays fact; users, songs, artists and time
dimensions), writes it with a sorted physical layout in a repeatable full
refresh, and answers reporting, data-quality and streaming questions over it.

Everything is expressed as DataFrame transformations so that Catalyst plans
and Spark executes the work; I/O happens only at the edges.
"""

__version__ = "0.1.0"
