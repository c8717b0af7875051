"""Jobs that keep state: tables stored as folders of part files, and a second run that goes on from the first."""

import os

from depotflow import jobs


def _as_folders(spark, source, target, tables):
    for name in tables:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_in_part_files(spark, small_dir, scratch):
    _as_folders(spark, small_dir, scratch, ["stock_moves", "articles", "barcodes"])
    assert _rows(jobs.stream_stock_net(spark, scratch)) == _rows(jobs.net_movements(spark, scratch))
    columns = ["activity", "sku", "ean", "updated_date"]
    assert _rows(jobs.stream_item_master(spark, scratch).select(columns)) == _rows(jobs.item_master(spark, scratch).select(columns))


def test_second_stream_run_reads_only_new_files(spark, small_dir, scratch):
    _as_folders(spark, small_dir, scratch, ["stock_moves"])
    first = jobs.stream_stock_net(spark, scratch).agg({"moves": "sum"}).first()[0]
    spark.read.parquet(f"{small_dir}/stock_moves.parquet").limit(10).write.mode("append").parquet(f"{scratch}/stock_moves.parquet")
    assert jobs.stream_stock_net(spark, scratch).agg({"moves": "sum"}).first()[0] == first + 10


def test_second_load_keeps_the_fact(spark, small_dir, scratch):
    state = os.path.join(scratch, "state")
    first = _rows(jobs.item_master_load(spark, small_dir, state))
    assert first and _rows(jobs.item_master_load(spark, small_dir, state)) == first
    batches = [spark.read.parquet(f.path).count() for f in os.scandir(f"{state}/staging")]
    assert max(batches) == len(first) and 0 < min(batches) < len(first)  # the second takes only the latest changes


def test_streams_read_tables_in_one_file(spark, small_dir):
    assert _rows(jobs.stream_stock_net(spark, small_dir)) == _rows(jobs.net_movements(spark, small_dir))
