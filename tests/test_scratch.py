from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from cardmill.errors import CardmillError
from cardmill.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    shared_folder,
)
from tests.support import assert_same_rows


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_fake_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert create_scratch_folder(spark, "lake").startswith(
        f"{shared_folder(spark)}/lake-"
    )
    assert create_scratch_folder(spark, "lake") != create_scratch_folder(spark, "lake")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(CardmillError, match=CHECKPOINT_DIR_KEY):
        shared_folder(make_fake_session(master, {}))


def test_materialize_persists_stable_rows_to_shared_folder(spark):
    df = materialize(
        spark.range(10).select(
            expr("reflect('java.util.UUID', 'randomUUID')").alias("drawn")
        )
    )
    assert_same_rows(df, df.select("drawn"))
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )
