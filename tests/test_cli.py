"""Tests for the CLI and the location of scratch and checkpoint directories."""

from types import SimpleNamespace

import pytest

from rowtide import cli
from rowtide.schema import ORDERS
from rowtide.sinks.scratch import new_scratch_dir, get_app_checkpoint_dir
from tests.support import (
    at_minute,
    make_change_message,
    write_messages,
    read_rows,
    make_version_row,
    collect_sorted_rows,
    write_warehouse,
)


def test_runs_job_with_typed_options(spark, tmp_path):
    versions = [
        make_version_row(ORDERS, "o", minute, order_status=str(minute))
        for minute in (0, 10)
    ]
    data_dir = write_warehouse(tmp_path, orders=versions)
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            "orders_as_of",
            "--data-dir",
            data_dir,
            "--moment",
            at_minute(5).isoformat(),
            "--save",
            output_dir,
        ]
    )
    assert [row["order_status"] for row in read_rows(output_dir)] == ["0"]


def test_widen_flag_enables_schema_evolution(spark, tmp_path):
    data_dir = str(tmp_path)
    for offset, flags in enumerate([[], ["--widen"]]):
        write_messages(
            tmp_path,
            [make_change_message(ORDERS, "c", str(offset), offset, channel="web")],
        )
        cli.main(
            [
                "ingest_change_stream",
                "--data-dir",
                data_dir,
                "--output-dir",
                data_dir,
                *flags,
            ]
        )
    orders_df = cli.JOBS["sql"](
        spark, data_dir, "SELECT order_id, channel FROM current_orders"
    )
    assert collect_sorted_rows(orders_df) == [("0", None), ("1", "web")]


def test_every_job_has_docstring_and_appears_in_help():
    help_text = cli.build_parser().format_help()
    assert all(job.__doc__ and name in help_text for name, job in cli.JOBS.items())


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
