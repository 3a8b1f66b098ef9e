from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from holdfast.sources.files import exists
from holdfast.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_scratch_root,
    short_lived,
)
from holdfast.sources.tables import create_local_table

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, SCHEMA, values)


def get_scanned_partitions(df):
    return {tuple(path.split("/")[-3:-1]) for path in df.inputFiles()}


def read_sorted_rows(table, **options):
    return sorted(map(tuple, table.read(**options).collect()))


def test_materialize_writes_to_scratch_root(spark):
    root = get_scratch_root(spark)
    assert root == spark.conf.get(CHECKPOINT_DIR_KEY, root).rstrip("/")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root.removeprefix("file:") in path for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_short_lived_deletes_only_files_materialized_in_its_scope(spark):
    outer_files = materialize(spark.range(3)).inputFiles()
    with short_lived(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
        assert all(exists(spark, path) for path in scoped_files)
    assert not any(exists(spark, path) for path in scoped_files)
    assert all(exists(spark, path) for path in outer_files)
