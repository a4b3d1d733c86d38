"""Streaming jobs: the final result after any batching, and after a restart from the checkpoint,
equals the batch result stated in SQL."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pyarrow.parquet as pq

from quarry.plans import package_sql
from quarry.sources.streams import read_table_stream
from quarry.sources.tables import PRODUCT_FLAGS, SCHEMAS
from quarry.streaming import panel_additions, store_months
from tests.compare import assert_same, duck


def write_parts(src: str, dst: str, parts: int, which: range) -> None:
    """Write slices ``which`` of a table cut into ``parts`` files (row order kept, so late rows
    stay late) into ``dst``."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))


def test_store_month_stream_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    got = store_months.store_month_stream(spark, root)
    assert_same(got, duck(root, package_sql("quarry.streaming", "store_month_stream")))


def test_store_month_stream_batches_and_restart(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    out, ckpt = f"{work}/totals", f"{work}/checkpoint"
    src = f"{root}/store_days.parquet"
    # the first run sees two files, one per micro-batch; the rest arrive before the restart
    write_parts(src, incoming, 5, range(0, 2))
    store_months.run_store_month_stream(read_table_stream(spark, incoming, "store_days", "*.parquet", 1), out, ckpt)
    write_parts(src, incoming, 5, range(2, 5))
    store_months.run_store_month_stream(read_table_stream(spark, incoming, "store_days", "*.parquet", 1), out, ckpt)
    batches = {p for p in os.listdir(out) if p.startswith("batch_id=")}
    assert len(batches) == 5
    assert_same(store_months.latest_totals(spark, out), duck(root, package_sql("quarry.streaming", "store_month_stream")))


def test_panel_stream_keeps_the_last_row_of_a_month_without_python(spark, scratch):
    os.makedirs(f"{scratch}/incoming")

    def arrive(name: str, *rows: tuple) -> None:
        full = [{"ncodpers": c, "fecha_dato": datetime.date(2015, m, 28), **dict.fromkeys(PRODUCT_FLAGS, 0), PRODUCT_FLAGS[3]: flag}
                for c, m, flag in rows]
        spark.createDataFrame(full, SCHEMAS["panel_months"]).coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/{name}/{part}", f"{scratch}/incoming/{name}.parquet")
        stream = read_table_stream(spark, f"{scratch}/incoming", "panel_months", "*.parquet", 1)
        assert "Pandas" not in panel_additions.additions_stream(stream)._jdf.queryExecution().analyzed().toString()
        panel_additions.run_additions_stream(stream, f"{scratch}/versions", f"{scratch}/checkpoint")

    def found() -> set:
        return {(r["ncodpers"], r["fecha_dato"].month, r["product_index"]) for r in panel_additions.latest_additions(spark, f"{scratch}/versions").collect()}

    arrive("a", (1, 1, 0), (1, 2, 1), (1, 4, 1), (2, 2, None), (2, 3, 1))
    assert found() == {(1, 2, 3), (1, 4, 3)}
    arrive("b", (1, 2, 0), (1, 3, 0), (2, 2, 0))  # corrects two rows and fills a gap
    assert found() == {(1, 4, 3), (2, 3, 3)}
