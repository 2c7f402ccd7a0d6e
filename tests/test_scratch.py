import uuid
from types import SimpleNamespace

import pytest

from tests.support import community, values
from threadmood.jobs.communities import refresh_priorities
from threadmood.scaling import scratch
from threadmood.scaling.scratch import materialize, create_scratch_folder, scratch_scope
from threadmood.sources import files
from threadmood.sources.database import JDBC_URL_CONF_KEY, Database
from threadmood.sources.store import Store


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_scope_deletes_only_folders_created_in_scope(spark, tmp_path):
    existing_dir = create_scratch_folder(spark, "test")
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "test")
        assert files.exists(spark, scoped_dir)
    files.release_temporary_folder(spark, tmp_path)
    assert [
        files.exists(spark, path) for path in (scoped_dir, existing_dir, tmp_path)
    ] == [False, True, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    unconfigured_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(unconfigured_session, "test")
    with pytest.raises(RuntimeError, match=JDBC_URL_CONF_KEY):
        Database.of_session(unconfigured_session)


@pytest.fixture
def remote_folder(spark, tmp_path, monkeypatch):
    """Point the scratch root at a ViewFS path that only the Hadoop FileSystem API can open."""
    mount_table = f"test{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link.{tmp_path}/remote", tmp_path.as_uri()
    )
    remote_uri = f"viewfs://{mount_table}{tmp_path}/remote"
    monkeypatch.setattr(scratch, "_shared_root", lambda _: remote_uri)
    return remote_uri


def test_jobs_work_on_remote_storage(spark, data_dir, remote_folder):
    store = Store.working_copy(spark, data_dir(communities=[community("cats", 2)]))
    refresh_priorities(store)
    assert store.root.startswith(remote_folder)
    assert values(store.communities.read()) == [("cats", 0)]


def test_remote_uri_is_not_treated_as_local_path(spark, tmp_path, remote_folder):
    with pytest.raises(RuntimeError, match=JDBC_URL_CONF_KEY):
        Database.of_session(spark)
    assert not (tmp_path / "remote").exists()
