"""Verify that per-file overhead stays low when bronze contains many small files."""

from datetime import date
from unittest.mock import patch

from aerostrata.jobs.silver import build_silver, build_load_manifest
from aerostrata.sources.bronze import count_excluded_files, list_bronze, read_bronze
from tests.support import write_bronze_csv, raw_flight, values


def test_small_files_share_tasks_and_are_listed_in_bulk(spark, lake):
    cores = spark.sparkContext.defaultParallelism
    client = spark.sparkContext._gateway._gateway_client
    file_names = sorted(f"{number}, legs.csv" for number in range(1000 + 64 * cores))
    for name in file_names:
        file = write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()], name)
    file.with_name("_empty folder").mkdir()
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        listing_df = list_bronze(spark, lake.bronze)

    assert sum(
        call.args[0].startswith("c\n") for call in send_command_spy.call_args_list
    ) < len(file_names)
    assert values(listing_df, "file_name") == file_names
    assert count_excluded_files(spark, lake.bronze) == 1
    assert read_bronze(spark, lake.bronze).rdd.getNumPartitions() <= cores + 1


def test_manifest_from_saved_row_counts_does_not_reread_source_files(
    spark, lake, tmp_path
):
    file = write_bronze_csv(
        lake.bronze, "2023-05-02", [raw_flight(), raw_flight(), raw_flight(dest="")]
    )
    build_silver(spark, lake.bronze, lake.silver, tally_path=str(tmp_path / "tally"))
    file.write_text("made unreadable for the test")
    manifest_df = build_load_manifest(
        spark, lake.bronze, lake.silver, tally_path=str(tmp_path / "tally")
    )
    assert values(manifest_df, *manifest_df.columns) == [
        (date(2023, 5, 2), file.name, "loaded", 3, 1)
    ]
