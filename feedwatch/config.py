"""Run parameters and the shared work folder.

Every job takes its clock from a :class:`RunConfig` instead of reading the wall
clock, so a run can be replayed and audited for any moment.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from feedwatch.functions.links import OBJECT_LINK_PATTERN


@dataclass(frozen=True)
class RunConfig:
    """Clock and rules of one scheduled cycle.

    ``as_of_ts`` is the local wall-clock moment of the run; ``as_of`` is its day.
    ``cutoff`` is the first business date the audit expects and recovery accepts.
    """

    as_of_ts: datetime = datetime(2026, 6, 10, 7, 0, 0)
    cutoff: date = date(2026, 1, 1)
    utc_offset_hours: int = -3
    recovery_lookback_days: int = 15
    daily_quota: int = 8
    root_folder: str = "Caixa de Entrada"
    link_pattern: str = OBJECT_LINK_PATTERN
    date_token: str = "data"
    # Fixed system tags and the automatic-mail suffix removed from display labels.
    subject_tags: tuple[str, ...] = ("[Sistema][Relatorio]", "[Sistema][Cadastro]")
    auto_mail_suffix: str = " - Email automatico"
    fetch_attempts: int = 3
    stale_factor: float = 1.5
    min_purge_months: int = 3
    manual_prefix: str = "manual://drive/"
    restatement_folder: str = "/landing/historico/"
    extra: dict = field(default_factory=dict)

    @property
    def as_of(self) -> date:
        return self.as_of_ts.date()

    @property
    def window_start(self) -> datetime:
        """00:00 on the first day of the month before as_of's month."""
        first = self.as_of.replace(day=1)
        prev = (first - timedelta(days=1)).replace(day=1)
        return datetime(prev.year, prev.month, 1)

    @property
    def month_start(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def recovery_since(self) -> datetime:
        return self.as_of_ts - timedelta(days=self.recovery_lookback_days)

    @property
    def now_utc(self) -> datetime:
        return self.as_of_ts - timedelta(hours=self.utc_offset_hours)


DEFAULT = RunConfig()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the session names one,
    else a folder in the session's warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _file_system(spark: SparkSession, path: str) -> tuple:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    files, p = _file_system(spark, path)
    return files.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a file, on any file system that Spark reads."""
    files, p = _file_system(spark, path)
    return files.exists(p) and files.getFileStatus(p).isFile()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
