"""What a micro-batch costs doesn't grow with the session's settings or with the stream's age."""

import datetime as dt

from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions import events
from cardlane.operators import scoring as rules
from cardlane.session import job_dir
from cardlane.streaming import batches, staging
from cardlane.streaming.dedup import ARRIVAL_HOUR

MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
NOTES = "path string, landed_at timestamp, body string"


def test_an_object_is_told_from_other_json(spark):
    objects = ["{}", " \t\r\n{\"a\": [1]} "]
    others = ["[{}]", "1", "\"{}\"", "", " ", "{", "{}x", "{},{}", "{}} x", "{}] x", "{}, \"w\": 1", "x{}", "\ufeff{}", "\f{}", None]
    df = spark.createDataFrame([(t,) for t in objects + others], "text string")
    assert [r[0] for r in df.select(events.is_json_object(df.text)).collect()] == [True] * len(objects) + [False] * len(others)


def test_staging_keeps_no_state_of_transactions(spark):
    root = job_dir(spark, "stream-stateless")
    event = '{"transaction_id": "t1", "account_id": "a", "amount_cents": %d, "currency": "USD", "merchant_id": "m", "merchant_category_code": "5411", "event_type": "FEE", "event_timestamp": "2026-01-01T00:00:00Z"}'
    rows = [(b"a", (event % cents).encode(), "t", 0, cents, dt.datetime(2026, 1, 1, 0, cents)) for cents in (3, 1, 2)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], MESSAGES).write.parquet(f"{root}/in/{i}")
    spark.createDataFrame([], NOTES).write.parquet(f"{root}/notes")
    envelopes = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    notes = spark.readStream.schema(NOTES).parquet(f"{root}/notes")
    query = staging.start(envelopes, notes, f"{root}/out", f"{root}/checkpoint", settings.PUBLIC_TEST_KEY, {"availableNow": True})
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert [r.amount_cents for r in staging.current(spark, f"{root}/out").collect()] == [3]


def test_only_named_folders_are_read(spark):
    path = job_dir(spark, "stream-folders")
    for batch, hour in enumerate((7, 8, 9)):
        batches.write_batch(spark.range(hour, hour + 1).withColumn(ARRIVAL_HOUR, F.lit(hour)), path, batch, [ARRIVAL_HOUR])
    found = batches.read_batches(spark, path, before=2, folders=[f"{ARRIVAL_HOUR}={h}" for h in (6, 8, 9)])
    assert {f.split("/")[-3] for f in found.inputFiles()} == {f"{ARRIVAL_HOUR}=8", f"{ARRIVAL_HOUR}=9"}
    assert [r.id for r in found.collect()] == [8]
    assert batches.read_batches(spark, path, folders=[f"{ARRIVAL_HOUR}=6"]) is None


def test_the_summary_reads_what_the_batch_wrote(spark):
    path = job_dir(spark, "stream-summary")
    scored = spark.createDataFrame([("BLOCK", 1.0), ("ALLOW", 0.5)], "fraud_label string, fraud_score double")
    batches.write_batch(scored.limit(1), path, 0)
    batches.write_batch(scored, path, 1)
    assert rules.summary(batches.read_batch(spark, path, 1, scored.schema)).first().total_transactions == 2
