"""Files dropped by hand are registered with the feed that their name or content tells."""

import datetime as dt

from feedwatch import jobs
from feedwatch.sources.tables import SCHEMAS

AT = dt.datetime(2026, 6, 10, 6)


def test_manual_files_are_registered_without_many_sorts(spark, tmp_path):
    files = {
        "/landing/historico/pacotes.csv": [b"a;b", b"1;2"],
        "/landing/historico/x.CSV": [b"Item do Fechamento de Contas;Valor", b"Produto A;1"],
        "/landing/historico/y.csv": [b"a,b"],
        "/landing/u1/produtos.csv": [b"a;b"],
    }
    listing = [(AT, None, p, p.rsplit("/", 1)[1], AT, 9, False) for p in files]
    lines = [(p, "", i, line) for p, found in files.items() for i, line in enumerate(found)]
    for name, rows in {"landed_files": listing, "report_lines": lines}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.manual_import(spark, str(tmp_path))
    assert {(r.file_name, r.feed, r.status) for r in found.collect()} == {
        ("pacotes.csv", "Consolidado de pacotes", "downloaded"), ("x.CSV", "Consolidado de produtos", "downloaded"), ("y.csv", None, "rejected")}
    # Each sort of a task holds memory of its own until the task ends.
    assert found._jdf.queryExecution().sparkPlan().toString().count("Window [") <= 2
