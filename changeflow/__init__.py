"""changeflow: keep analytic tables in step with a stream of database changes, on Spark.

Change records arrive in the Kafka row shape (topic, partition, offset, key, value, ...), each value
a JSON envelope ``{"payload": {"before", "after", "op", "ts_ms"}}``.  The library decodes them per
registered table, settles duplicates, late arrivals and deletes by record key, and maintains
partitioned, bucketed Parquet tables merged on write or on read, with compaction, retention,
commit history and catalog registration.  A second family of jobs cleans and analyses clickstream
events.  Everything is expressed with the DataFrame, SQL and Structured Streaming APIs.
"""

from changeflow.spec import TableSpec, load_specs

__all__ = ["TableSpec", "load_specs"]
