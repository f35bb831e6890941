from pathlib import Path
from types import SimpleNamespace

import pytest

from ridemill.scratch import (
    materialize,
    release_scratch,
    new_scratch_folder,
    new_scratch_table,
)
from ridemill.sinks.warehouse import write_table


def test_release_scratch_deletes_only_scratch_data_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    table, path = new_scratch_table(spark, "kept")
    write_table(materialized_df, table, path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    local_paths = [
        Path(uri.removeprefix("file:"))
        for uri in (checkpoint_dir, path, materialized_df.inputFiles()[0])
    ]
    assert all(local_paths[0] in local_path.parents for local_path in local_paths[1:])

    release_scratch(spark)

    assert [local_path.exists() for local_path in local_paths] == [True, False, False]
    assert not spark.catalog.tableExists(table)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
