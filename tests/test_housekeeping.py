"""Test that recurring jobs do not accumulate checkpoints or state across runs."""

from __future__ import annotations

import os
import time
from pathlib import Path

from lanewise.plans.gold import build_gold, update_gold
from lanewise.plans.warehouse import Warehouse
from lanewise.schemas import SILVER_ROUTES, SILVER_TRAFFIC, Table
from lanewise.session import shared_dir
from lanewise.sources.file_streams import MAX_FILE_AGE_SETTING, file_stream
from lanewise.streaming.delivery import AVAILABLE_NOW, start
from tests.support import create_arrow_table, collect_sorted_rows, settings


def list_checkpoint_files(spark, root: Path) -> set[Path]:
    paths = [*Path(shared_dir(spark)).rglob("rdd-*/*"), *root.rglob("_work/*")]
    return {*paths, *Path(shared_dir(spark)).glob("*/rows_*")}


def test_gold_jobs_clean_up_checkpoints(spark, tmp_path):
    def create_reading_df(duration: int):
        return spark.createDataFrame(
            create_arrow_table(
                SILVER_TRAFFIC, [("2024-01-01", "08:00:00", "A", duration)]
            )
        )

    def read_daily_min_max() -> list[tuple]:
        return collect_sorted_rows(
            gold.read("daily_route_summary"), "min_duration", "max_duration"
        )

    _, silver, gold = Warehouse(
        spark, str(tmp_path), schema_prefix=None
    ).layers.values()
    silver.publish(
        {
            "traffic": create_reading_df(10),
            "routes": spark.createDataFrame(
                create_arrow_table(SILVER_ROUTES, [("A",)])
            ),
        }
    )
    files_before = list_checkpoint_files(spark, tmp_path)
    update_gold(silver, gold)
    with silver.load() as load:
        load.append("traffic", create_reading_df(20))
    update_gold(silver, gold)
    assert (read_daily_min_max(), list_checkpoint_files(spark, tmp_path)) == (
        [(10, 20)],
        files_before,
    )
    build_gold(silver, gold, read_once=True)
    assert (read_daily_min_max(), list_checkpoint_files(spark, tmp_path)) == (
        [(10, 20)],
        files_before,
    )


def test_file_stream_ingests_old_files_unless_max_file_age_is_set(spark, tmp_path):
    def ingest_lines(base_dir: Path) -> list[tuple]:
        (base_dir / "in").mkdir(parents=True)
        for name, age_days in (("new", 0), ("old", 400)):
            (base_dir / "in" / name).write_text(name)
            os.utime(base_dir / "in" / name, (0, time.time() - age_days * 86_400))
            lines_df = file_stream(spark, Table("lines", {"value": "STRING"})).text(
                f"{base_dir}/in"
            )
            writer = lines_df.writeStream.format("text").option(
                "path", f"{base_dir}/out"
            )
            start(writer, f"{base_dir}/progress", AVAILABLE_NOW).awaitTermination()
        return collect_sorted_rows(spark.read.text(f"{base_dir}/out"))

    assert ingest_lines(tmp_path / "default") == [("new",), ("old",)]
    with settings(spark, {MAX_FILE_AGE_SETTING: "30d"}):
        assert ingest_lines(tmp_path / "bounded") == [("new",)]
