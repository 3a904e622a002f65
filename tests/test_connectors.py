"""Test JDBC against an embedded Derby database in the Spark JVM, and Kafka without a broker."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    LARGEST_PRICE,
    START,
    at,
    make_ticker_frame,
    message,
    make_topic_record,
    create_dataframe,
    tick,
    write_parquet_atomically,
)
from tests.comparison import assert_same_rows
from tickwright.cli.main import main
from tickwright.functions.times import to_instant
from tickwright.operators.candles import candles_at_intervals
from tickwright.plans.store import check_data_flow
from tickwright.queries.candles import minute_candles
from tickwright.schemas import TICKER_FRAMES, TICKS, TOPIC_RECORDS, build_candle_layout
from tickwright.session import session_settings
from tickwright.sources.database import (
    PASSWORD_ENV_VAR,
    SETTINGS_PREFIX,
    Database,
    DatabaseWriteError,
)
from tickwright.sources.inputs import stream_location
from tickwright.sources.kafka import KafkaTopic, from_kafka_rows, to_kafka_rows
from tickwright.streaming.ingest import start_consumer, start_publisher
from tickwright.streaming.runtime import run_jobs


@pytest.fixture
def database(spark):
    java_system = spark.sparkContext._jvm.java.lang.System
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    return Database(
        spark, url, "org.apache.derby.iapi.jdbc.AutoloadedDriver", connections=2
    )


def _load_ticks(database):
    rows = [
        tick(0, at(minutes=minute, microseconds=1), price, symbol, volume=price)
        for symbol, price in {
            "AB": 1,
            "AB ": "0.00000001",
            "Ä😀": LARGEST_PRICE,
        }.items()
        for minute in (-1, 0, 0.5, 9, 10)
    ]
    ticks_df = create_dataframe(
        database.spark, TICKS, [row | {"id": n} for n, row in enumerate(rows)]
    )
    database.create_table(TICKS)
    database.append(TICKS, ticks_df)
    return ticks_df


def test_rejected_write_raises(database):
    ticks_df = _load_ticks(database)
    with pytest.raises(DatabaseWriteError, match="ticks"):
        database.append(TICKS, ticks_df)


def test_database_cycle_supports_existing_schema(spark, database, capsys):
    _load_ticks(replace(database, table_names={"ticks": "market.prices"}))
    database.execute("RENAME COLUMN market.prices.timestamp_ms TO epoch")
    settings = {
        "url": database.url,
        "driver": database.driver_class,
        "connections": "2",
    }
    settings |= {
        "table.ticks": "market.prices",
        "table.stored_candles_1min": "market.bars",
    }
    command = [
        "database-cycle",
        "--now",
        at(minutes=10).isoformat(),
        "--intervals",
        "1",
    ]
    command += [
        "--then",
        "CREATE VIEW stored_candles_1min AS SELECT * FROM market.bars",
    ]
    with session_settings(
        spark, {SETTINGS_PREFIX + key: settings[key] for key in settings}
    ):
        main(command)
    assert capsys.readouterr().out == '{"stored_candles_1min": 6}\n'
    assert database.read(build_candle_layout(1), START, at(hours=1)).count() == 6


def test_reports_and_monitor_read_from_database(spark, database):
    ticks_df = _load_ticks(database)
    settings = {
        "url": database.url,
        "driver": database.driver_class,
        "connections": "2",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + key: settings[key] for key in settings}
    ):
        assert_same_rows(
            minute_candles(spark, "jdbc:"), candles_at_intervals(ticks_df, [1, 5])
        )
        totals = dict(check_data_flow(spark, "jdbc:").select("item", "total").collect())
    assert (totals["ticks"], totals["stored_candles_1min"]) == (15, None)


def test_consumer_deduplicates_redelivered_records(spark, database, store, tmp_path):
    records = [
        make_topic_record(offset, message(tick(0, START, offset)))
        for offset in range(3)
    ]
    for batch_id, batch in enumerate([records[:2], records[1:]]):
        write_parquet_atomically(
            tmp_path / "topic" / f"{batch_id}.parquet", TOPIC_RECORDS, batch
        )
        stream_df = stream_location(spark, tmp_path / "topic", TOPIC_RECORDS)
        run_jobs([start_consumer(stream_df, store, database=database)])
    assert_same_rows(
        database.read(TICKS, START, at(hours=1), ["price"]), [(0,), (1,), (2,)]
    )


def test_consumer_writes_to_existing_table_and_resumes_after_write_failure(
    spark, database, store
):
    database.execute(
        """CREATE TABLE quotes (id INT GENERATED ALWAYS AS IDENTITY, symbol VARCHAR(20),
        price DECIMAL(20, 8), epoch BIGINT, event_time TIMESTAMP, volume DECIMAL(20, 8),
        created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP, CONSTRAINT cheap CHECK (price < 2))"""
    )
    mapped_db = replace(
        database,
        table_names={"ticks": "quotes"},
        column_names={"timestamp_ms": "epoch"},
    )
    records = [
        make_topic_record(offset, message(tick(0, START, offset)))
        for offset in range(3)
    ]
    store.topic.append(create_dataframe(spark, TOPIC_RECORDS, records))
    with pytest.raises(StreamingQueryException, match="DatabaseWriteError"):
        run_jobs([start_consumer(store.topic.stream(), store, database=mapped_db)])
    assert mapped_db.count(TICKS) == 0

    database.execute("ALTER TABLE quotes DROP CONSTRAINT cheap")
    run_jobs([start_consumer(store.topic.stream(), store, database=mapped_db)])
    assert_same_rows(mapped_db.read(TICKS).dropna().select("price"), [(0,), (1,), (2,)])


def test_connection_error_is_not_treated_as_missing_table(database):
    with pytest.raises(Py4JJavaError, match="not found"):
        replace(database, url="jdbc:derby:memory:none").create_table(TICKS)


def test_password_is_read_from_environment_and_omitted_from_repr(spark, monkeypatch):
    # These are dummy credentials.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-secret")
    settings = {"url": "jdbc:none", "driver": "none", "user": "nobody"}
    with session_settings(
        spark, {SETTINGS_PREFIX + key: settings[key] for key in settings}
    ):
        database = Database.from_settings(spark)
    assert database.credentials == {"user": "nobody", "password": "not-a-secret"}
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)


def test_kafka_options(spark):
    with session_settings(spark, {"spark.tickwright.kafka.security.protocol": "SSL"}):
        topic = KafkaTopic.from_address(spark, "kafka://one:9092,two:9092/prices")
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    reader_options = common_options | {
        "subscribe": "prices",
        "startingOffsets": "latest",
    }
    writer_options = common_options | {"topic": "prices", "kafka.acks": "all"}
    assert topic.reader_options("latest").items() >= reader_options.items()
    assert topic.writer_options().items() >= writer_options.items()
    with pytest.raises(ValueError, match="host:port/topic"):
        KafkaTopic.from_address(spark, "kafka://one:9092")


def test_publisher_sends_only_valid_frames_to_kafka(
    spark, store, tmp_path, monkeypatch
):
    sent_rows = []
    monkeypatch.setattr(
        KafkaTopic, "send", lambda _, records: sent_rows.extend(records.collect())
    )
    write_parquet_atomically(
        tmp_path / "feed.parquet",
        TICKER_FRAMES,
        [make_ticker_frame(1, '{"s": "A"}'), make_ticker_frame(2, "ping")],
    )
    frames_df = stream_location(spark, tmp_path / "feed.parquet", TICKER_FRAMES)
    topic = KafkaTopic(spark, "one:9092", "prices")
    [report] = run_jobs([start_publisher(frames_df, store, topic=topic)])
    assert [row.frame_id for row in sent_rows] == [1]
    assert report.written == {"prices": 1, "rejected_frames": 1}


def test_records_round_trip_through_kafka_row_format(spark):
    records_df = create_dataframe(
        spark, TOPIC_RECORDS, [make_topic_record(7, '{"symbol": "Ä"}', partition=2)]
    )
    [(value,)] = to_kafka_rows(records_df).collect()
    kafka_df = records_df.select(
        F.col("partition_id").cast("int").alias("partition"),
        F.col("log_offset").alias("offset"),
        to_instant(F.col("sent_at")).alias("timestamp"),
        F.lit(value).alias("value"),
    )
    assert_same_rows(from_kafka_rows(kafka_df), records_df)
