"""Which feed a report file belongs to, from its header and, failing that, its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions import csvtext
from feedwatch.functions.text import strip_ws
from feedwatch.sources.report_files import (
    HEADER_SEARCH_LINES, LOAD_SNIFF_CHARS, Store, csv_lines, file_head, first_semicolon_line, is_blank, semicolon_offsets, unstored,
)

SERVICES, PRODUCTS, PACKAGES = "Consolidado de servicos", "Consolidado de produtos", "Consolidado de pacotes"
PAYMENTS, APPOINTMENTS, EXPENSES, DAILY_STOCK = "Formas de Pagamento", "Agendamentos", "Despesas", "Estoque Diario"
ITEM_HEADER = "item do fechamento de contas"

# Exact header names (trimmed, lower case) that identify a feed, tried in order.
SCHEMA_RULES = [
    (["id do agendamento", "profissional da vez"], APPOINTMENTS),
    (["codigo despesa", "data de vencimento"], EXPENSES),
    (["tipo forma pagamento"], PAYMENTS),
    (["id do horario", "id profissional", "id do profissional", "id_profissional"], SERVICES),
]

# File-name fragments that identify a feed, tried in order.
NAME_RULES = [
    ("agendamento", APPOINTMENTS),
    ("forma_pagamento", PAYMENTS),
    ("estoque_diario", DAILY_STOCK),
    ("pacotes", PACKAGES),
    ("produtos", PRODUCTS),
    ("servicos", SERVICES),
]


def _names(header: Column) -> Column:
    return F.transform(header, lambda h: F.lower(strip_ws(h)))


def classify_by_schema(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Feed of each CSV file from exact header names, then from the item column's values."""
    h = headers.select("path", _names(F.col("header")).alias("names"))
    item_pos = F.array_position(F.col("names"), ITEM_HEADER)
    h = h.withColumn("item_pos", item_pos)
    items = (
        rows.join(h.filter(F.col("item_pos") > 0).select("path", "item_pos"), "path")
        .select("path", F.lower(F.get(F.col("cells"), (F.col("item_pos") - 1).cast("int"))).alias("v"))
        .groupBy("path")
        .agg(
            F.bool_or(F.instr("v", "produto") > 0).alias("any_produto"),
            F.bool_or(F.instr("v", "pacote") > 0).alias("any_pacote"),
        )
    )
    j = h.join(items, "path", "left")
    feed = None
    for names, label in SCHEMA_RULES:
        cond = F.arrays_overlap(F.col("names"), F.array(*[F.lit(n) for n in names]))
        feed = F.when(cond, label) if feed is None else feed.when(cond, label)
    feed = feed.when(
        F.col("item_pos") > 0,
        F.when(F.col("any_produto"), PRODUCTS).when(F.col("any_pacote"), PACKAGES),
    )
    return j.select("path", feed.alias("feed"))


def classify_by_name_or_content(paths: DataFrame, lines: DataFrame, scan_rows: int = 100, store: Store = unstored) -> DataFrame:
    """Looser classifier for manually dropped files: name, header words, first telling item, stock.

    ``paths`` holds (path, file_name) of the files to classify. Items are read only in files that neither
    their name nor their header decides.
    """
    csv = csv_lines(lines)
    text = csvtext.decode_utf8_lenient(F.col("line"))
    semicolons = store(csv.groupBy("path").agg(first_semicolon_line()), "semicolons")
    offsets = semicolon_offsets(csv, semicolons, store, offset=text)
    delimiter = F.when(F.col("offset") < LOAD_SNIFF_CHARS, ";").otherwise(",")

    def fields(text: Column) -> Column:
        return F.transform(csvtext.split_fields(text, F.col("delim")), lambda f: F.lower(strip_ws(f)))

    first = file_head(csv, HEADER_SEARCH_LINES, ("path",)).filter(F.col("pos") == 0).select("path", text.alias("text"))
    header = first.join(offsets, "path", "left").select("path", "text", delimiter.alias("delim")).select("path", "delim", fields(F.col("text")).alias("hdr"))

    def any_field(word: str) -> Column:
        return F.exists("hdr", lambda f: F.instr(f, word) > 0)

    name = F.lower(F.col("file_name"))
    by_name = None
    for frag, label_ in NAME_RULES:
        c = F.instr(name, frag) > 0
        by_name = F.when(c, label_) if by_name is None else by_name.when(c, label_)
    by_header = (
        F.when(any_field("agendamento"), APPOINTMENTS)
        .when(any_field("codigo despesa") | any_field("vencimento"), EXPENSES)
        .when(any_field("tipo forma pagamento"), PAYMENTS)
    )
    stock = F.when(any_field("estoque") & any_field("posicao"), DAILY_STOCK)
    files = store(paths.select("path", "file_name").join(header, "path", "left").select(
        "path", "delim", F.array_position("hdr", ITEM_HEADER).alias("item_pos"), F.coalesce(by_name, by_header).alias("feed"), stock.alias("stock"),
    ), "files-by-header")
    undecided = store(files.filter(F.col("feed").isNull() & (F.col("item_pos") > 0)).select("path", "delim", "item_pos").distinct(), "undecided-files")

    # Only the ``scan_rows`` lines after a header matter: a per-file group limit.
    body = file_head(csv, scan_rows + 1, ("path",)).filter(F.col("pos") > 0).join(undecided, "path")
    item = F.get(fields(F.col("text")), (F.col("item_pos") - 1).cast("int"))
    items = body.select("path", "pos", "delim", "item_pos", text.alias("text")).select("path", "pos", is_blank(F.col("text")).alias("blank"), item.alias("item"))
    label = F.when(F.instr("item", "produto") > 0, PRODUCTS).when(F.instr("item", "pacote") > 0, PACKAGES).when(F.instr("item", "servi") > 0, SERVICES)
    telling = items.select("path", "pos", "blank", label.alias("label")).groupBy("path").agg(
        F.min(F.when(F.col("blank"), F.col("pos"))).alias("stop"),
        F.min(F.when(F.col("label").isNotNull(), F.struct("pos", "label"))).alias("first"),
    ).filter(F.col("stop").isNull() | (F.col("first.pos") < F.col("stop"))).select("path", F.col("first.label").alias("content_feed"))
    return files.join(telling, "path", "left").select("path", F.coalesce("feed", "content_feed", "stock").alias("feed"))
