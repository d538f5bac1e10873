"""Publishing records to a message topic through Spark's Kafka sink.

The Kafka connector jar must be on the classpath (``spark.jars.packages``);
records are produced with ``acks=all``, so a write succeeds only once every
in-sync replica has the record. Records carry no key, so the producer
spreads them over partitions.
"""

from pyspark.sql import DataFrame

PRODUCER_OPTIONS = {"kafka.acks": "all"}


def publish_records(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Write ``records`` (topic, key, value) to the brokers, waiting for all replicas."""
    writer = records.select("topic", "key", "value").write.format("kafka")
    for key, value in {**PRODUCER_OPTIONS, "kafka.bootstrap.servers": bootstrap_servers, **options}.items():
        writer = writer.option(key, value)
    writer.save()
