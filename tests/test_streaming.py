"""Tests that streaming results match batch results across micro-batch splits and restarts."""

from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from driftgauge.models.trees import TreeEnsemble
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.profile import Profile
from driftgauge.plans import streams_sql
from driftgauge.plans.shared_sql import EVENT_WEEK
from driftgauge.sources import schemas
from driftgauge.streaming.base import ChangedInputError, read_stream
from driftgauge.streaming.drift import ClosedWeeks, LiveDrift
from driftgauge.streaming.monitor import LiveMonitor
from driftgauge.streaming.payments import DailyVolume, LabelJoin, LiveScoring
from driftgauge.streaming.records import FileIngest, SustainedDrift
from tests.compare import assert_matches_sql, assert_rows, run_sql

LATE_TXN_IDS_SQL = f"SELECT txn_id FROM batch_rows WHERE week > {EVENT_WEEK} + 1"


class LandingFolder:
    """A streaming source directory that receives slices of a table as Parquet files."""

    def __init__(self, tables, name, schema, root):
        self.table = pq.read_table(tables.path(name))
        self._spark = tables.spark
        self._schema = schema
        self._folder = root / name
        self._folder.mkdir()

    def deliver(self, batch):
        pq.write_table(
            batch, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def deliver_half(self, offset):
        self.deliver(self.table.take(list(range(offset, len(self.table), 2))))

    def stream(self):
        return read_stream(
            self._spark, str(self._folder), self._schema, files_per_trigger=1
        )


@pytest.fixture
def payments(awkward, tmp_path):
    return LandingFolder(awkward, "batch_rows", schemas.PAYMENT_SCHEMA, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def crash(monkeypatch):
    """Run a job that fails after writing a micro-batch but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def inject_failure(writer, process_batch):
        def process_then_fail(batch_df, epoch_id):
            process_batch(batch_df, epoch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run(job, *sources, every=None):
        with monkeypatch.context() as patched:
            patched.setattr(DataStreamWriter, "foreachBatch", inject_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.start(
                    *(source.stream() for source in sources), every=every
                ).awaitTermination()

    return run


@pytest.fixture
def in_two_halves(crash):
    """Process alternating rows in two runs, crashing and recovering during the second."""

    def run(job_factory, *sources):
        for half in (0, 1):
            for source in sources:
                source.deliver_half(half)
            if half:
                crash(job_factory(), *sources)
            result_df = job_factory().run(*(source.stream() for source in sources))
        return result_df

    return run


def test_live_drift(spark, awkward, payments, folder, in_two_halves):
    profile = awkward.profile()
    result_df = in_two_halves(lambda: LiveDrift(spark, folder, profile), payments)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.LIVE_DRIFT)


def test_live_scoring(spark, awkward, payments, folder, in_two_halves):
    model = awkward.model()
    result_df = in_two_halves(lambda: LiveScoring(spark, folder, model), payments)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.PREDICTIONS)


def test_daily_volume(spark, awkward, payments, folder, in_two_halves):
    result_df = in_two_halves(lambda: DailyVolume(spark, folder), payments)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.DAILY_VOLUME)


def test_micro_batch_prunes_state_partitions_of_unaffected_weeks(
    spark, payments, folder, tmp_path
):
    job = DailyVolume(spark, folder)
    is_early = pc.field("event_ts") < datetime(2024, 1, 22)
    payments.deliver(payments.table.filter(is_early))
    job.run(payments.stream())
    # Corrupt the state files of the early weeks so that any attempt to read them fails.
    state_files = list(tmp_path.glob("job/*/*week=*/epoch=0/*.parquet"))
    for path in state_files:
        path.write_bytes(b"unreadable")
    payments.deliver(payments.table.filter(~is_early))
    daily_rows = job.run(payments.stream()).collect()
    assert len(state_files) > 2 and sum(row.n_rows for row in daily_rows) == len(
        payments.table
    )


def test_stream_restart_rejects_changed_baseline_or_model(
    spark, awkward, payments, folder
):
    profile = awkward.profile()
    model = awkward.model()
    LiveMonitor(spark, folder, profile, model).run(payments.stream())
    truncated_model = TreeEnsemble(awkward["model_trees"].limit(1))
    jobs_by_changed_input = {
        "baseline": LiveMonitor(
            spark, folder, Profile.fit(awkward["batch_rows"]), model
        ),
        "model": LiveMonitor(spark, folder, profile, truncated_model),
    }
    for changed_input, job in jobs_by_changed_input.items():
        with pytest.raises(ChangedInputError, match=f"another {changed_input}"):
            job.run(payments.stream())
    reloaded_inputs = Profile.from_table(profile.to_table(spark)), awkward.model()
    LiveMonitor(spark, folder, *reloaded_inputs).run(payments.stream())


def test_label_join(spark, awkward, payments, folder, tmp_path, in_two_halves):
    labels = LandingFolder(
        awkward, "label_events", schemas.LABEL_EVENT_SCHEMA, tmp_path
    )
    result_df = in_two_halves(lambda: LabelJoin(spark, folder), payments, labels)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.LABEL_OUTCOMES)


def test_file_ingest(spark, awkward, folder, tmp_path, in_two_halves):
    files = LandingFolder(awkward, "batch_files", schemas.DELIVERY_SCHEMA, tmp_path)
    result_df = in_two_halves(lambda: FileIngest(spark, folder), files)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.DELIVERY_LEDGER)


def test_sustained_drift(spark, awkward, folder, tmp_path, in_two_halves):
    runs = LandingFolder(awkward, "run_history", schemas.RUN_SCHEMA, tmp_path)
    result_df = in_two_halves(lambda: SustainedDrift(spark, folder), runs)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.SUSTAINED_DRIFT)


def test_live_monitor(spark, awkward, payments, folder, in_two_halves):
    job = LiveMonitor(spark, folder, awkward.profile(), awkward.model())
    result_df = in_two_halves(lambda: job, payments)
    assert_matches_sql(result_df, awkward.data_dir, streams_sql.MODEL_RESULTS)
    assert_rows(job.alerts(), evaluate_alerts(result_df).drop("alert_no"))
    metrics_df = job.outputs.runs.metrics.read()
    assert metrics_df.count() == 8 * result_df.count()
    assert_rows(
        metrics_df.filter("metric = 'f1_score'").select("step", "value"),
        result_df.select("week", "f1"),
    )


def test_alert_is_retracted_when_remaining_rows_of_week_arrive(
    spark, awkward, payments, folder
):
    first_week = payments.table.filter(pc.field("week") == 1)
    profile = Profile.fit(awkward["batch_rows"].filter("week = 1"), ["v5"])
    job = LiveMonitor(spark, folder, profile, awkward.model())
    is_low = pc.field("v5") < 1e6 + 0.5
    for predicate, n_alerts in ((is_low, 1), (~is_low, 0)):
        payments.deliver(first_week.filter(predicate))
        job.run(payments.stream())
        assert job.alerts().filter("alert_type = 'data_drift'").count() == n_alerts


def test_closed_weeks_are_published_once_and_never_change(
    spark, awkward, payments, folder, crash
):
    job = ClosedWeeks(spark, folder, awkward.profile())
    week = pc.field("week")
    payments.deliver(payments.table.filter(week <= 3))
    initial_rows = job.run(payments.stream()).collect()
    assert max(row.event_week for row in initial_rows) == 2

    payments.deliver(payments.table.filter(week > 3))
    crash(job, payments)
    final_df = job.run(payments.stream())
    assert_matches_sql(final_df, awkward.data_dir, streams_sql.CLOSED_WEEKS)
    assert set(initial_rows) <= set(final_df.collect())
    late_txn_ids = run_sql(awkward.data_dir, LATE_TXN_IDS_SQL)
    assert_rows(job.too_late().select("txn_id"), late_txn_ids)

    replayed_batch = payments.table.filter(week == 2)
    payments.deliver(replayed_batch)
    assert_matches_sql(
        job.run(payments.stream()), awkward.data_dir, streams_sql.CLOSED_WEEKS
    )
    assert job.too_late().count() == len(late_txn_ids) + len(replayed_batch)


def test_running_stream_treats_latest_batch_as_incomplete(
    spark, awkward, payments, folder, crash
):
    job = ClosedWeeks(spark, folder, awkward.profile())
    payments.deliver(payments.table)
    crash(job, payments, every="1 second")
    query = job.start(payments.stream(), every="1 second")
    query.processAllAvailable()
    query.stop()
    earlier_weeks_sql = (
        f"SELECT * FROM ({streams_sql.CLOSED_WEEKS}) WHERE event_week < 8"
    )
    assert_matches_sql(job.read(), awkward.data_dir, earlier_weeks_sql)
    assert_rows(
        job.too_late().select("txn_id"), run_sql(awkward.data_dir, LATE_TXN_IDS_SQL)
    )
