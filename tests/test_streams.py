"""Streaming jobs give the batch jobs' answers when their input arrives in pieces."""

import datetime as dt
from pathlib import Path

import pytest

from feedwatch import jobs
from feedwatch.config import new_work_dir
from feedwatch.sources.tables import SCHEMAS
from feedwatch.streaming import streams
from helpers import rows_of

# Tables the coverage streams consume, and the number of files each is split into.
SPLIT = {"report_lines": 3, "landed_files": 2}


@pytest.fixture(scope="module")
def split_base(spark, data_dir, tmp_path_factory):
    """The smallest sample with the streamed tables split into several files, so the lines of
    one report file arrive over several micro-batches."""
    base = tmp_path_factory.mktemp("split")
    src = Path(data_dir) / "sf0.001"
    for name, schema in SCHEMAS.items():
        df = spark.read.schema(schema).parquet(str(src / f"{name}.parquet"))
        df.repartition(SPLIT.get(name, 1)).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def test_split_lines_span_batches(spark, split_base):
    files = list(Path(split_base, "report_lines.parquet").glob("*.parquet"))
    assert len(files) == SPLIT["report_lines"]
    per_file = [set(r.path for r in spark.read.parquet(str(f)).select("path").distinct().collect()) for f in files]
    assert per_file[0] & per_file[1], "some report file must have lines in two pieces"


def test_stream_coverage_equals_batch(spark, split_base):
    assert rows_of(streams.stream_coverage(spark, split_base)) == rows_of(jobs.refresh_inventory(spark, split_base))


def test_stream_feed_freshness_equals_batch(spark, split_base):
    batch = jobs.audit_report(spark, split_base).select("feed", "last_date", "status")
    assert rows_of(streams.stream_feed_freshness(spark, split_base)) == rows_of(batch)


PACKAGES, PRODUCTS = "Consolidado de pacotes", "Consolidado de produtos"
LISTED = dt.datetime(2026, 6, 10, 6)


def _export(name: str, first_line: int, *rows: str) -> list[tuple]:
    """Lines of an invented restatement export."""
    head = ["DataHora do Fechamento de Contas;Item do Fechamento de Contas;Cliente;Valor"] if first_line == 0 else []
    return [(f"/landing/historico/{name}", "", first_line + i, bytearray(r.encode())) for i, r in enumerate([*head, *rows])]


@pytest.mark.parametrize("streams_first", [True, False])
def test_stream_consolidate_with_files_in_parts(spark, data_dir, tmp_path, streams_first):
    """A file looks like packages until its last part shows that it holds products; the stream stops between the parts."""
    src = Path(data_dir) / "sf0.001"
    for name, schema in SCHEMAS.items():
        if name not in ("report_lines", "landed_files", "closing_history"):
            spark.read.schema(schema).parquet(str(src / f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    day = dt.datetime(2026, 1, 5)
    history = [(feed, at, f"e{i}", item, None, "c", 1.0, 1, "old.xlsx") for i, (feed, at, item) in enumerate([
        (PACKAGES, day, "Pacote"), (PACKAGES, day, "Pacote"), (PRODUCTS, day, "Produto"), (PRODUCTS, dt.datetime(2026, 2, 1), "Produto"), (PACKAGES, None, "Pacote")])]
    spark.createDataFrame(history, SCHEMAS["closing_history"]).write.parquet(str(tmp_path / "closing_history.parquet"))

    def arrive(table: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    def listed(name: str, at: dt.datetime) -> tuple:
        return (at, None, f"/landing/historico/{name}", name, dt.datetime(2026, 6, 1), 10, False)

    base, work = str(tmp_path), new_work_dir(spark, "stream-test")
    arrive("landed_files", [listed("a.csv", LISTED), listed("gone.csv", LISTED)])
    arrive("report_lines", _export("a.csv", 0, "05/01/2026;Pacote 1;x;10", "06/03/2026;Pacote 2;x;10") + _export("gone.csv", 0, "07/04/2026;Pacote 9;y;1"))
    if streams_first:
        first = streams.stream_consolidate(spark, base, work=work)
        assert rows_of(first) == rows_of(jobs.history_merge(spark, base))
        assert first.filter("source_file = 'a.csv'").count() == 2
    arrive("report_lines", _export("a.csv", 3, "08/01/2026;Produto 3;x;10"))
    arrive("landed_files", [listed("a.csv", LISTED + dt.timedelta(days=1))])
    for _ in range(2):  # a call without new input changes nothing
        got = streams.stream_consolidate(spark, base, work=work)
        assert rows_of(got) == rows_of(jobs.history_merge(spark, base))
    assert {r.feed for r in got.filter("source_file = 'a.csv'").collect()} == {PRODUCTS}
    assert got.filter(f"feed = '{PACKAGES}'").count() == 3 and got.filter("source_file = 'gone.csv'").count() == 0


def test_stream_coverage_goes_on_after_a_stop(spark, split_base, tmp_path):
    """Half of the lines first, then the rest, in one work folder."""
    for name in SCHEMAS:
        source = Path(split_base, f"{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        files = sorted(source.glob("*.parquet"))
        for f in files[: 1 if name == "report_lines" else None]:
            (tmp_path / f"{name}.parquet" / f.name).write_bytes(f.read_bytes())
    work = new_work_dir(spark, "stream-test")
    streams.stream_coverage(spark, str(tmp_path), work=work)
    for f in sorted(Path(split_base, "report_lines.parquet").glob("*.parquet"))[1:]:
        (tmp_path / "report_lines.parquet" / f.name).write_bytes(f.read_bytes())
    assert rows_of(streams.stream_coverage(spark, str(tmp_path), work=work)) == rows_of(jobs.refresh_inventory(spark, split_base))
