"""Readers for the raw input tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the warehouse.
APP_LOG = "app_log"
DB_BINLOG = "db_binlog"
ROUTING_RULES = "routing_rules"
DIM_PROVINCE = "dim_province"
DIM_TRADEMARK = "dim_trademark"
DIM_CATEGORY3 = "dim_category3"
DIM_SPU = "dim_spu"
DIM_SKU = "dim_sku"
DIM_USER = "dim_user"
WORD_DICT = "word_dict"

DIMENSIONS = (DIM_PROVINCE, DIM_TRADEMARK, DIM_CATEGORY3, DIM_SPU, DIM_SKU, DIM_USER)
WAREHOUSE_TABLES = (APP_LOG, DB_BINLOG, ROUTING_RULES, *DIMENSIONS, WORD_DICT)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


#: Of what one task scans, this many parts are made to be parsed: text that is well compressed takes many times as much memory.
PARTS_PER_SCAN = 8


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a narrow input by `key`, so that it is parsed in small parts of even size.

    A small input that fits one row group would be parsed by a single task. Of a large one, a
    task reads so much well compressed text that its parsed rows take gigabytes; the number of parts
    therefore grows with the input, and adaptive execution doesn't put them together again. Since the
    partitioning is by the de-duplication key, a following `distinct()` that includes the key
    needs no further shuffle.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, PARTS_PER_SCAN * df.rdd.getNumPartitions()), key)
