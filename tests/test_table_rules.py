"""Rules that keep tables whole: restarts, rebuilds, strict input and single rounding."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlane.functions.events import is_json_object
from cardlane.functions.tokens import KEY_ENV_VAR, python_token, token
from cardlane.operators.scoring import half_up
from cardlane.operators.staging import CANDIDATE_COLUMNS, upsert
from cardlane.plans import events, fraud, ingest, staging
from cardlane.sources.landing import parsed_records
from cardlane.sources.sinks import job_key, write_table
from cardlane.streaming import dedup
from cardlane.streaming import ingest as stream_ingest
from cardlane.streaming.batches import write_batch
from tests.conftest import envelope_rows
from tests.plain_records import decode_record, encode_record


def test_stream_with_a_new_checkpoint_keeps_earlier_rows(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(5).write.parquet(source)

    def run(checkpoint):
        stream = spark.readStream.schema("id long").parquet(source)
        write = lambda batch, number: [write_batch(batch, out, number) for _ in range(2)]  # the second as a retry
        stream.writeStream.foreachBatch(write).option("checkpointLocation", str(tmp_path / checkpoint)).trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(out).count()

    assert [run("a"), run("a"), run("b")] == [5, 5, 10]


def test_rebuild_leaves_no_stale_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("2026-01-01", "2026-01-02"):
            write_table(spark.createDataFrame([(1, day)], "id int, event_date string"), str(tmp_path / "t"), ["event_date"])
        assert spark.read.parquet(str(tmp_path / "t")).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), (' {"a": {"b": []}} \n', True), ('{"a": 1} junk', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False),
    ('{"a": 1}]', False), ("[1]", False), ("7", False), ('{"a": ', False), (None, False),
])
def test_only_one_whole_object_counts(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t")).alias("o"), parsed_records(F.concat(F.lit("["), "t", F.lit("]"))).alias("r")).first()
    assert row.o == good
    if good:
        assert len(row.r) == 1


def test_file_with_trailing_text_does_not_parse(spark):
    bodies = [('[{"transaction_id": "a"}] junk',), ('[{"transaction_id": "a"}]]',), ('[{"transaction_id": "a"}]\n',)]
    assert [r[0] is None for r in spark.createDataFrame(bodies, "b string").select(parsed_records(F.col("b"))).collect()] == [True, True, False]


def test_rates_are_rounded_once(spark):
    row = spark.range(1).select(half_up(F.lit(2100), F.lit(103), 4).cast("double"), half_up(F.lit(-5), F.lit(2), 0).cast("double"), half_up(F.lit(1), F.lit(8), 2).cast("double")).first()
    assert tuple(row) == (20.3883, -3.0, 0.13)


def test_jobs_without_a_key_fail(monkeypatch):
    monkeypatch.delenv(KEY_ENV_VAR)
    with pytest.raises(ValueError):
        job_key()
    assert job_key("made up for the test") == (b"made up for the test", False)


def test_secret_key_takes_text_that_is_not_utf8(spark):
    rows = spark.sql("select cast(x'41FF42' as string) as t union all select 'a' union all select ''")
    got = [{r[0] for r in rows.select(token("t", "made up for the test", native)).collect()} for native in (True, False)]
    assert got[0] == got[1] and len(got[0]) == 3 and {python_token("a", "made up for the test"), ""} < got[0]


def test_jobs_on_tables_without_rows(spark, small, tmp_path):
    for name in ("envelopes", "landing_files", "accounts", "merchants"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    row = fraud.fraud_summary(spark, str(tmp_path)).first()
    assert (row.total_transactions, row.blocked, row.review_queue) == (0, 0, 0)
    for job in (ingest.raw_backfill, staging.stg_transactions, staging.merge_late, staging.retention, fraud.fct_transactions, fraud.route_decisions):
        assert job(spark, str(tmp_path)).count() == 0


def test_replayed_message_is_in_exactly_one_table(spark, tmp_path):
    # Made up for the test: upper-case names that the repair mends; the second has no amount.
    good = '{"TRANSACTION_ID": "a", "account_id": "x", "amount_cents": 5, "currency": "USD", "merchant_id": "m", "merchant_category_code": "5411", "event_type": "PURCHASE", "event_timestamp": "2026-01-01T00:00:00Z", "card_last_four": "1234"}'
    values = [good, '{"TRANSACTION_ID": "b"}', "{broken"]
    envelope_rows(spark, [("k", v, 0, i, "2026-01-01T00:00:00") for i, v in enumerate(values)]).write.parquet(str(tmp_path / "envelopes.parquet"))
    out = str(tmp_path / "out")
    assert sorted((r.offset, r.replayed) for r in events.dlq_replay(spark, str(tmp_path), out).collect()) == [(0, True), (1, True), (2, False)]
    assert [r.kafka_offset for r in spark.read.parquet(f"{out}/raw_transactions").collect()] == [0]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/still_dead").collect()) == [1, 2]


def test_record_leaves_out_metadata_without_a_value():
    row = dict.fromkeys(["transaction_id", "account_id", "currency", "merchant_id", "merchant_category_code", "event_type", "event_timestamp", "card_last_four"], "x")
    row |= {"amount_cents": 1, "is_international": False, "metadata": '{"a": null, "b": "c"}'}
    assert decode_record(encode_record(row))["metadata"] == '{"b": "c"}'


def deduplicated(spark, tmp_path, arrivals):
    """Ids that the deduplicating stream keeps of (id, broker time, event day), one micro-batch each."""
    out, writer = str(tmp_path / "out"), dedup.DedupBatchWriter(str(tmp_path / "out"))
    for number, (name, at, day) in enumerate(arrivals):
        row = spark.createDataFrame([(name, f"2026-01-02 {at}:00", f"{day} 12:00:00")], "transaction_id string, b string, c string")
        rows = row.select("transaction_id", F.to_timestamp("b").alias("kafka_timestamp"), F.to_timestamp("c").alias("event_ts"))
        writer(rows, number)
        writer(rows, number)  # as a retry
    return sorted(r.transaction_id for r in spark.read.parquet(out).collect())


def test_stream_keeps_late_transactions_and_drops_repeats(spark, tmp_path):
    # A first event, a repeat five minutes later, and one that happened a day before it was sent.
    arrivals = [("a", "12:00", "2026-01-02"), ("b", "12:04", "2026-01-02"), ("a", "12:05", "2026-01-02"), ("late", "12:30", "2026-01-01")]
    assert deduplicated(spark, tmp_path, arrivals) == ["a", "b", "late"]


def test_stream_keeps_what_a_lagging_partition_sends(spark, tmp_path):
    day = "2026-01-02"
    # The partition of "slow" is 36 minutes behind; "a" comes again there within its ten minutes, "b" after them.
    arrivals = [("a", "12:00", day), ("b", "12:40", day), ("c", "12:41", day), ("slow", "12:05", day), ("a", "12:06", day), ("b", "12:52", day)]
    assert deduplicated(spark, tmp_path, arrivals) == ["a", "b", "b", "c", "slow"]


def test_streams_without_rows_give_empty_tables(spark, small, tmp_path):
    spark.read.parquet(os.path.join(small, "landing_files.parquet")).limit(0).write.parquet(str(tmp_path / "landing_files.parquet"))
    assert staging.landing_auto_ingest(spark, str(tmp_path)).count() == 0
    assert stream_ingest.raw_table(spark, str(tmp_path / "none")).count() == dedup.read(spark, str(tmp_path / "none")).count() == 0


def test_upsert_shuffles_only_what_updates_name(spark):
    columns = "transaction_id string, arrived_at timestamp, source string, kafka_partition int, kafka_offset bigint, source_file string, file_row_number bigint"
    rest = [c for c in CANDIDATE_COLUMNS if c not in columns]
    table = lambda ids, day: spark.createDataFrame([(i, dt.datetime(2026, 1, day), "stream", 0, 1, None, None) for i in ids], columns).withColumns({c: F.lit("v") for c in rest})
    merged = upsert(table("abc", 1), table("cd", 2))
    assert sorted((r.transaction_id, r.arrived_at.day) for r in merged.collect()) == [("a", 1), ("b", 1), ("c", 2), ("d", 2)]
