"""Readers and writers for the team and pitcher game logs.

Logs arrive as one file per circuit, season and kind (``CCC/YYYYteamstats.csv``
and ``CCC/YYYYpitching.csv``). Columns are bound by name against a declared
schema, never by position, and the season always comes from the file name.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondcast.functions import columns as C
from diamondcast.session import files_under, first_line
from diamondcast.sources.schemas import PITCHING_SCHEMA, SCHEMAS, TEAMSTATS_SCHEMA


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast known columns by name, add absent known columns as NULL and keep
    unknown columns after them, so yearly layouts union by name."""
    kinds = dict(df.dtypes)

    def typed(f: T.StructField):
        if f.name not in kinds:
            return F.lit(None).cast(f.dataType)
        # A column with blanks may have been delivered as 3.0 for 3.
        whole = kinds[f.name] == "string" and isinstance(f.dataType, T.IntegralType)
        return (F.col(f.name).cast("double") if whole else F.col(f.name)).cast(f.dataType)

    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*[typed(f).alias(f.name) for f in schema.fields], *extra)


def empty_log(spark: SparkSession, kind: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[kind])


_FILE_RE = {
    "teamstats": re.compile(r"^([0-9]{4})teamstats\.csv$"),
    "pitching": re.compile(r"^([0-9]{4})pitching\.csv$"),
}


def yearly_files(spark: SparkSession, root: str, kind: str, years: Iterable[int] | None = None) -> list[str]:
    """Delivered files of one kind under ``root`` (one folder per circuit), on any file system."""
    wanted = None if years is None else {int(y) for y in years}
    names = [(path, _FILE_RE[kind].match(path.rsplit("/", 1)[-1])) for path in files_under(spark, root)]
    return [path for path, m in names if m and (wanted is None or int(m.group(1)) in wanted)]


# What the reader puts for an empty field; a character that no text has, so that quoted empty texts stay apart.
NO_VALUE = "\x00"
# Headers read at the same time.
HEADER_THREADS = 16


def file_layouts(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files by their header, the columns in delivered order. Files without a header line are left out."""
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        lines = list(pool.map(lambda path: first_line(spark, path), paths))
    found: dict[tuple[str, ...], list[str]] = {}
    for path, line in zip(paths, lines, strict=True):
        if line:
            found.setdefault(tuple(next(csv.reader([line]))), []).append(path)
    return found


def read_yearly_csv(spark: SparkSession, root: str, kind: str, years: Iterable[int] | None = None) -> DataFrame:
    """Read every delivered ``kind`` file under ``root`` by column name.

    Files with the same header are read together, so there are as many reads as
    layouts, however many files were delivered; the results are united by name, and a
    known column that a layout lacks is NULL. An unquoted empty field is NULL, a quoted one an empty text,
    and quoted text keeps its blanks, quotes and line breaks. ``source_file`` is the
    file's folder and name if it carries none. No team file raises; no pitching
    file gives an empty typed table, so every game then takes the default starter values.
    """
    layouts = file_layouts(spark, yearly_files(spark, root, kind, years))
    if not layouts:
        if kind == "teamstats":
            raise FileNotFoundError(f"no team game log file under {root}")
        return empty_log(spark, kind)
    out = None
    for header, paths in layouts.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        # Line breaks inside fields mean that one task reads a file: a season of one circuit.
        raw = spark.read.schema(schema).csv(paths, header=True, enforceSchema=False, multiLine=True, escape='"',
                                            nullValue=NO_VALUE)
        if "source_file" not in header:
            raw = raw.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), "[^/]+/[^/]+$", 0))
        part = conform(raw, SCHEMAS[kind])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def ingest_teamstats(raw: DataFrame) -> DataFrame:
    """Typed, normalized team rows, every delivered row kept.

    gid is stripped of surrounding white space, the side flag lower-cased and
    stripped, the win text mapped to a 0/1 target, the date parsed (a text in
    neither accepted layout fails the load) and the season taken from the file
    name.
    """
    return raw.select(
        C.game_id("gid").alias("gid"),
        "team",
        "opp",
        "park",
        C.strict_game_date("date").alias("date"),
        C.season_of_file("source_file").alias("season"),
        C.side_flag("vishome").alias("side"),
        C.win_target("win").alias("target"),
        "b_r", "b_h", "b_hr", "p_r", "p_h", "d_e",
        "source_file",
        "loaded_at",
    )


def ingest_pitching(raw: DataFrame) -> DataFrame:
    """Typed pitcher appearances with normalized game ids, every row kept."""
    return raw.select(
        C.game_id("gid").alias("gid"),
        "team",
        "id",
        C.strict_game_date("date").alias("date"),
        C.season_of_file("source_file").alias("season"),
        "p_seq",
        (F.col("p_seq") == 1).alias("is_start"),
        "p_ipouts", "p_er", "p_h", "p_w",
        "loaded_at",
    )


def write_by_season(df: DataFrame, path: str, column: str = "season", fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``column``."""
    df.write.mode("overwrite").partitionBy(column).format(fmt).save(path)


def _sql():
    from diamondcast.functions import sql as Q

    team = f"""
SELECT {Q.strip('gid')} AS gid, team, opp, park, {Q.game_date('date')} AS date, {Q.season()} AS season,
       {Q.side()} AS side, {Q.target()} AS target, b_r, b_h, b_hr, p_r, p_h, d_e, source_file, loaded_at
FROM teamstats
"""
    pitch = f"""
SELECT {Q.strip('gid')} AS gid, team, id, {Q.game_date('date')} AS date, {Q.season()} AS season, p_seq,
       p_seq = 1 AS is_start, p_ipouts, p_er, p_h, p_w, loaded_at
FROM pitching
"""
    return team, pitch


# Plain SQL restating typed team rows; typed pitcher appearances.
TEAMSTATS_INGEST_SQL, PITCHING_INGEST_SQL = _sql()
