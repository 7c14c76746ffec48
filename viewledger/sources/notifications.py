"""Parse the upload notifications that the object store sends for new files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.counters import to_count
from viewledger.functions.dates import to_utc_time
from viewledger.functions.keys import extract_dataset
from viewledger.sources.bodies import parse_bodies

# The fields that the jobs read from each element of a message's Records array.
RECORD_SCHEMA = (
    "struct<eventTime: string, s3: struct<object: struct<key: string, size: string>>>"
)

# The crawler that refreshes each dataset's catalog table.
CRAWLERS = {
    "channel_data": "channel_data_crawler",
    "video_details": "video_details_crawler",
}


def route_arrivals(notifications: DataFrame) -> DataFrame:
    """Return one row per upload record, with the ``crawler`` that must refresh its ``dataset``.

    Every record in a message is included. Malformed messages produce no rows and unknown datasets get a null
    crawler, so neither fails the job. ``object_key`` is not decoded. Supports batch and streaming input.
    """
    key = F.col("record.s3.object.key")
    dataset = extract_dataset(key)
    crawlers = F.map_from_arrays(F.lit(list(CRAWLERS)), F.lit(list(CRAWLERS.values())))
    return (
        parse_bodies(notifications, "Records", RECORD_SCHEMA)
        .select(
            "notification_id",
            "received_at",
            F.posexplode("payload.Records").alias("offset", "record"),
        )
        .select(
            "notification_id",
            "received_at",
            (F.col("offset") + 1).alias("record_no"),
            key.alias("object_key"),
            to_count(F.col("record.s3.object.size")).alias("size"),
            to_utc_time(F.col("record.eventTime")).alias("event_time"),
            dataset.alias("dataset"),
            F.try_element_at(crawlers, dataset).alias("crawler"),
        )
    )
