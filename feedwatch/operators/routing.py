"""Routing mail to feeds by subject, and the subject-derived rules of the feed catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.text import norm_key, strip_ws
from feedwatch.sources.mail import distinct_messages


def normalize_subjects(messages: DataFrame) -> DataFrame:
    return distinct_messages(messages).select("message_id", "subject", norm_key(F.col("subject")).alias("subject_norm"))


def route_messages(scan: DataFrame, messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep a candidate (feed, message) when the message's subject key contains the feed's.
    Replies and forwards match; one message may feed several feeds."""
    subj = distinct_messages(messages).select(
        "message_id", F.col("subject").isNotNull().alias("has_subject"), norm_key(F.col("subject")).alias("subject_norm")
    )
    fk = F.broadcast(feeds.select("feed", norm_key(F.col("subject")).alias("feed_subject_norm")))
    return (
        scan.join(subj, "message_id")
        .join(fk, "feed")
        .filter(F.col("has_subject") & (F.instr("subject_norm", F.col("feed_subject_norm")) > 0))
        .select("feed", "message_id", "received_at")
        .dropDuplicates(["feed", "message_id"])
    )


def unrouted_messages(messages: DataFrame, feeds: DataFrame, root_folder: str, since: datetime) -> DataFrame:
    """Recent root-folder messages whose subject matches no feed subject: recovery candidates."""
    msgs = distinct_messages(messages).filter(
        (norm_key(F.col("folder")) == norm_key(F.lit(root_folder)))
        & (F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
    ).withColumn("subject_norm", norm_key(F.col("subject")))
    fk = F.broadcast(feeds.select(norm_key(F.col("subject")).alias("feed_subject_norm")))
    matched = msgs.subject.isNotNull() & (F.instr(msgs.subject_norm, fk.feed_subject_norm) > 0)
    return msgs.join(fk, matched, "left_anti").select("message_id", "account", "subject", "received_at")


def subject_feed_key(messages: DataFrame) -> DataFrame:
    """Map a subject to a feed key by ordered substring rules (lower case, accents kept)."""
    s = F.lower(F.coalesce(F.col("subject"), F.lit("")))

    def has(*words: str):
        cond = None
        for w in words:
            c = F.instr(s, w) > 0
            cond = c if cond is None else cond | c
        return cond

    key = (
        F.when(has("servicos"), F.when(has("lista", "cadastro"), "Lista Servicos").otherwise("Consolidado de servicos"))
        .when(has("produtos"), F.when(has("lista", "relatorio"), "Lista Produtos").otherwise("Consolidado de produtos"))
        .when(has("pacotes"), "Consolidado de pacotes")
        .when(has("agendamento"), "Agendamentos")
        .when(has("despesa"), "Despesas")
        .when(has("estoque"), F.when(has("mensal"), "Estoque Mensal").otherwise("Estoque Diario"))
        .when(has("pagamentos", "forma"), "Formas de Pagamento")
        .when(has("cliente"), "Clientes")
        .when(has("profissionais"), "Profissionais")
        .otherwise("")
    )
    return distinct_messages(messages).select("message_id", "subject", key.alias("feed_key"))


def subject_labels(feeds: DataFrame, tags: tuple[str, ...], suffix: str) -> DataFrame:
    label = F.col("subject")
    for tag in (*tags, suffix):
        label = F.replace(label, F.lit(tag), F.lit(""))
    return feeds.select("feed", strip_ws(label).alias("label"))


def feed_lags(feeds: DataFrame) -> DataFrame:
    """Default lags implied by a feed's subject (dating) and key (freshness), checked against the catalog."""
    s = F.lower(F.col("subject"))
    dating = (
        F.when((F.instr(s, "consolidado") > 0) | (F.instr(s, "pagamento") > 0), 2)
        .when(
            (F.instr(s, "agendamento") > 0) | (F.instr(s, "despesa") > 0)
            | ((F.instr(s, "estoque") > 0) & (F.instr(s, "diario") > 0)),
            1,
        )
        .otherwise(0)
    )
    sla = F.when((F.instr("feed", "Consolidado") > 0) | (F.instr("feed", "Pagamento") > 0), 2).otherwise(1)
    return feeds.select(
        "feed",
        dating.cast("int").alias("dating_lag"),
        sla.cast("int").alias("sla_lag"),
        ((dating == F.col("lag_days")) & (sla == F.col("sla_lag_days"))).alias("agrees"),
    )
