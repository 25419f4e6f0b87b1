"""Schemas shared by sources, operators and sinks."""

from pyspark.sql import types as T

# The broker's record envelope, as Spark's Kafka source returns it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Identity of one broker record.  Rows that share it are copies, identical in
# every column, so any projection of record-derived columns is reduced to one
# row per record with a plain ``distinct()``: a hash aggregate on the row,
# where ``dropDuplicates`` on the key would sort to pick a first value.
RECORD_KEY = ["topic", "partition", "offset"]

REQUEST_COLUMNS = ["lane", "batch_id", "key", "url", "n_records", "body"]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("lane", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields
    + [
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)

# A malformed record: the broker's envelope, the lane it was for and why it was refused.
REJECT_SCHEMA = T.StructType(
    ENVELOPE_SCHEMA.fields + [T.StructField("lane", T.StringType()), T.StructField("reason", T.StringType())]
)

# Validation outcomes, in the order the checks run.
OUTCOME_OK = "ok"
OUTCOME_DROPPED = "dropped"
REJECT_REASONS = ["bad_key", "null_value", "bad_arity", "bad_quantity", "bad_number"]
