"""Messages for live clients: one for each accepted click, with the emoji that changed and who may see it.

The stream reads the change log of the toggle stream, so clicks are validated
once for all that follow from them. Log and messages are written by file sinks
with checkpoints: after a stop, a message is neither lost nor sent again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from emojitally.operators.toggles import reaction_change_events
from emojitally.streaming.toggles import CHANGE_SCHEMA


def start_message_stream(spark: SparkSession, changes_dir: str, tables, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Append the messages of new changes to ``out_dir``, in the columns of `reaction_change_events`."""
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(changes_dir)
    messages = reaction_change_events(changes, tables.posts, tables.topics, tables.categories, tables.topic_users)
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
