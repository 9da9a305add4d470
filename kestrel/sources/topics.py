"""Message-broker records: ``key, value, topic, partition, offset, timestamp``.

The same functions work on a live Kafka stream (``kafka_stream``) and on a table of records
already read, so batch replays and streams share one code path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import java_split
from kestrel.functions.timefmt import tick_start
from kestrel.session import shared_folder
from kestrel.sources.app_json import one_json_object

INSTALL_CODE_TOPICS = ("install-codes-a", "install-codes-b", "install-codes-c")
TYPED_TOPIC = "typed-records"
RECORD_ID = ["topic", "partition", "offset"]


def assignment(topics=INSTALL_CODE_TOPICS, partitions=range(8)) -> dict[str, list[int]]:
    """An explicit topic -> partitions assignment (default: 3 topics x 8 partitions)."""
    return {t: list(partitions) for t in topics}


def kafka_stream(spark: SparkSession, servers: str, assign: dict[str, list[int]],
                 starting_offsets: dict | str = "latest", options: dict | None = None) -> DataFrame:
    """A Kafka stream over explicitly assigned partitions, starting at the given offsets.

    ``starting_offsets`` is ``'earliest'``, ``'latest'`` or ``{topic: {partition: offset}}``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("assign", json.dumps(assign))
              .option("startingOffsets", starting_offsets if isinstance(starting_offsets, str)
                      else json.dumps({t: {str(p): o for p, o in ps.items()} for t, ps in starting_offsets.items()})))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def assigned(records: DataFrame, assign: dict[str, list[int]], starting_offsets: dict | None = None) -> DataFrame:
    """Records of the assigned partitions at or after their starting offsets.

    The condition is plain column predicates, so a Parquet scan skips other topics' row groups.
    """
    cond = F.lit(False)
    for topic, parts in assign.items():
        part_cond = (F.col("topic") == topic) & F.col("partition").isin(list(parts))
        for p, start in ((starting_offsets or {}).get(topic) or {}).items():
            part_cond = part_cond & ((F.col("partition") != int(p)) | (F.col("offset") >= int(start)))
        cond = cond | part_cond
    return records.where(cond)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once; repeated deliveries are identical copies."""
    return records.dropDuplicates(RECORD_ID)


def as_text(records: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8; null stays null."""
    return records.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), "timestamp")


def code_tokens(records: DataFrame, tick_seconds: int | None = None, keep_blank: bool = False) -> DataFrame:
    """Tokens of non-null text values, split on U+0020 with Java rules (an empty value is one empty token).

    With ``tick_seconds``, each token carries ``tick_start``, the epoch-aligned interval of its
    record's timestamp. With ``keep_blank``, a value of only spaces, which has no tokens, gives one
    row with a null token.
    """
    vals = records.where(F.col("value").isNotNull())
    extra = [tick_start("timestamp", tick_seconds).alias("tick_start")] if tick_seconds else []
    explode = F.explode_outer if keep_blank else F.explode
    return vals.select("timestamp", *extra, explode(java_split(F.col("value").cast("string"))).alias("token"))


def install_code_records(records: DataFrame, starting_offsets: dict | None = None) -> DataFrame:
    """The 24 install-code partitions, each record once."""
    return distinct_records(assigned(records, assignment(), starting_offsets))


def typed_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(decoded, quarantined)`` records of the typed topic.

    Tombstones (null values) are skipped. A value must be UTF-8 text holding one JSON object;
    ``value`` is its integer field when within 32 bits and ``name`` its string field. Other values
    are quarantined with ``topic, partition, offset``. Outside streams, both come from one parse.
    """
    recs = records.where(F.col("topic") == TYPED_TOPIC).dropDuplicates(["partition", "offset"]) \
        .where(F.col("value").isNotNull())
    text = F.col("value").cast("string")
    doc = F.when(F.is_valid_utf8(text), one_json_object(text))
    parsed = recs.select("topic", "partition", "offset", doc.alias("doc"))
    if not records.isStreaming:
        shared_folder(records.sparkSession)
        parsed = parsed.checkpoint()
    v_type = F.schema_of_variant(F.try_variant_get("doc", "$.value", "variant"))
    n_type = F.schema_of_variant(F.try_variant_get("doc", "$.name", "variant"))
    value = F.try_variant_get("doc", "$.value", "bigint")
    decoded = (parsed.where(F.col("doc").isNotNull())
               .select("partition", "offset",
                       F.when((v_type == "BIGINT") & value.between(-2147483648, 2147483647), value.cast("int"))
                       .alias("value"),
                       F.when(n_type == "STRING", F.try_variant_get("doc", "$.name", "string")).alias("name")))
    bad = parsed.where(F.col("doc").isNull()).select("topic", "partition", "offset")
    return decoded, bad


def typed_payloads(df: DataFrame, topic: str = TYPED_TOPIC, value: str = "value", name: str = "name") -> DataFrame:
    """Typed ``{value, name}`` records as keyless JSON messages for the typed topic."""
    body = F.to_json(F.struct(F.col(value).cast("int").alias("value"), F.col(name).cast("string").alias("name")))
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.encode(body, "UTF-8").alias("value"))


def messages(df: DataFrame, topic: str, value_col: str) -> DataFrame:
    """Keyless text messages ``topic, key, value`` ready for a Kafka writer."""
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.encode(F.col(value_col), "UTF-8").alias("value"))


def publish(msgs: DataFrame, servers: str, options: dict | None = None) -> None:
    """Send messages to the broker (Kafka sink); each row's ``topic`` column names its topic."""
    writer = msgs.write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
