"""Readers of the landed tables.

Tables live as `<base_dir>/<name>.parquet` (a file or a folder of files).
Readers declare the schema, so Spark prunes columns and pushes filters into
the Parquet scan instead of inferring types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.sources.schemas import REQUIRED, SCHEDULE_RAW, STORED, TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """The landed prediction log, with the runs published to the folder `published`, if any."""
    log = read_table(spark, base_dir, "prediction_log")
    if published is None:
        return log
    runs = read_output(spark, published, TABLES["prediction_log"], required=False)
    return log.unionByName(runs.select(log.columns))


def read_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the landed schedule feed.

    A feed without expected-goal coverage may lack one or both xG columns.
    Expected goals only make sense as a pair, so when either column is absent
    from all stored files both are read as null. A column that only some files
    lack is null for the rows of those files.
    """
    path = table_path(base_dir, "schedule_raw")
    stored = set(spark.read.option("mergeSchema", True).parquet(path).columns)
    raw = spark.read.schema(SCHEDULE_RAW).parquet(path)
    if not {"home_xg", "away_xg"} <= stored:
        raw = raw.withColumns({"home_xg": F.lit(None).cast("double"),
                               "away_xg": F.lit(None).cast("double")})
    return raw


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_output(spark: SparkSession, path: str, schema, required: bool = True,
                fmt: str = "parquet") -> DataFrame:
    """Read a table a job wrote earlier, with its declared schema.

    A missing required table is an error; a missing optional one reads as an
    empty table, so a report over it produces no rows instead of failing.
    """
    if not path_exists(spark, path):
        if required:
            raise FileNotFoundError(f"required table is missing: {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ssxxx")
    return reader.format(fmt).load(path)


def read_results(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written results table, keeping only rows with both goal counts.

    Rows missing xG stay: the models accept missing xG.
    """
    return read_output(spark, path, schema, True, fmt).dropna(subset=["home_goals", "away_goals"])


def store_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Save a job's table under its name, replacing an earlier one, and read it back."""
    df.select(STORED[name].fieldNames()).write.mode("overwrite").parquet(f"{folder}/{name}")
    return stored_table(df.sparkSession, folder, name)


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table that an earlier job saved, as declared in `STORED`.

    A missing results or fixtures table is an error; missing predictions or standings are
    an empty table. Results come without matches that lack a goal count.
    """
    found = read_output(spark, f"{folder}/{name}", STORED[name], name in REQUIRED)
    return found.dropna(subset=["home_goals", "away_goals"]) if name == "results" else found
