"""Topics as directories: publish rows, read them back as a stream or a table.

A topic directory holds Parquet files of ``seq``-ordered rows.  Spark's file source
reads it as a stream (each new file set is a micro-batch, tracked in the reader's
checkpoint) and the file sink writes it exactly once.  With a broker, the same
columns map to the Kafka source and sink (``value`` = body, offsets = ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

RAW_LOG_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("topic_part", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("collector", StringType()),
    StructField("body", StringType()),
])

RAW_CHANGE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("topic_part", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])


def publish(rows: DataFrame, topic_dir: str) -> None:
    """Append rows to a topic directory in one write."""
    rows.write.mode("append").parquet(topic_dir)


def read_stream(spark: SparkSession, topic_dir: str, schema: StructType, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_dir)


#: How far behind the newest line, by arrival, a line may come (again) and still be told from a new one.
REDELIVERY = "30 days"


def each_line_once(lines: DataFrame, within: str = REDELIVERY) -> DataFrame:
    """A stream without redelivered lines; a line is known by its topic partition and ``seq``.

    Spark keeps the lines of the last ``within`` in its state; whatever arrived longer ago is dropped, so choose it
    above the largest lag of a topic partition.
    """
    return lines.withWatermark("received_at", within).dropDuplicatesWithinWatermark(["topic_part", "seq"])


def read_table(spark: SparkSession, topic_dir: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(topic_dir)


def kafka_options(bootstrap: str, topic: str) -> dict[str, str]:
    """Options for reading a topic from a broker: committed records only, from the latest offset."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": "latest",
        "kafka.isolation.level": "read_committed",
    }


def write_console(rows: DataFrame, checkpoint: str, num_rows: int = 20):
    """Print a stream's rows as they come (for watching a job by eye)."""
    return (rows.writeStream.format("console").option("numRows", str(num_rows)).option("truncate", "false")
            .option("checkpointLocation", checkpoint).start())


def to_topic_value(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Kafka sink columns: ``value`` as UTF-8 JSON of the row (nulls left out), optional ``key``."""
    from pyspark.sql import functions as F

    cols = [F.to_json(F.struct(*[c for c in rows.columns])).alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return rows.select(*cols)


def read_kafka_lines(spark: SparkSession, bootstrap: str, topic: str, extra: dict[str, str] | None = None
                     ) -> DataFrame:
    """A Kafka topic as raw lines with the landed-table columns.

    ``seq`` is the record's offset, ``topic_part`` its partition and ``received_at`` its
    broker timestamp; the body is the UTF-8 value.  Offsets order records within a
    partition only, so a job that needs one arrival order across partitions reads a
    single-partition topic (or lands lines with a global ``seq`` first).  Needs the
    Spark Kafka connector on the classpath.
    """
    from pyspark.sql import functions as F

    opts = {**kafka_options(bootstrap, topic), **(extra or {})}
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("partition").cast("int").alias("topic_part"),
        F.col("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("collector"),
        F.col("value").cast("string").alias("body"),
    )


def write_kafka(rows: DataFrame, bootstrap: str, checkpoint: str, topic: str | None = None):
    """Stream rows with a ``value`` (and optional ``topic``) column to Kafka.

    Without ``topic`` each row names its own target topic, as routed facts do.  The
    Kafka sink delivers at least once; consumers de-duplicate on the ``seq`` inside
    the value.
    """
    w = rows.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if topic:
        w = w.option("topic", topic)
    return w.option("checkpointLocation", checkpoint).start()
