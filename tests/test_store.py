from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from refreshops.session import get_checkpoint_dir, stage
from refreshops.sources import Tables, TableStore
from refreshops.sources import store as store_module
from refreshops.sources.publishing import publish
from refreshops.sources.store import TOMBSTONE_COLUMN, TableChange, append_or_upsert
from tests.support import at, make_input_df, collect_sorted_rows, stop_before_commit


@pytest.fixture
def store(spark, out_dir):
    return TableStore(spark, out_dir)


@pytest.fixture
def failing(spark):
    return spark.range(4).selectExpr(
        "if(id < 3, id, raise_error('made to fail')) AS id"
    )


def test_failed_write_leaves_table_unchanged(spark, store, failing):
    snapshot_df = store.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        store.replace("numbers", failing)
    assert collect_sorted_rows(store.read("numbers")) == [(0,)]
    assert collect_sorted_rows(store.replace("numbers", spark.range(5, 6))) == [(5,)]
    assert collect_sorted_rows(snapshot_df) == [(0,)]


def test_multi_table_commit_is_atomic(spark, store, failing):
    with pytest.raises(PySparkException):
        store.commit(one=spark.range(1), other=failing)
    assert not store.exists("one") and not store.exists("other")


def test_failure_before_commit_marker_leaves_tables_unchanged(spark, store, out_dir):
    store.commit(one=spark.range(1), other=spark.range(1))
    changes = {"one": spark.range(5, 6), "other": append_or_upsert(spark.range(5, 6))}
    with stop_before_commit("other"):
        store.commit(**changes)
    Path(out_dir, "one/_versions/00000002.json").write_text('{"marker": "cut off')
    assert (
        collect_sorted_rows(store.read("one"))
        == collect_sorted_rows(store.read("other"))
        == [(0,)]
    )
    store.commit(**changes)
    assert (
        collect_sorted_rows(store.read("one")),
        collect_sorted_rows(store.read("other")),
    ) == ([(5,)], [(0,), (5,)])


def test_reads_latest_of_many_versions(spark, store):
    for i in range(10):
        assert collect_sorted_rows(store.append("numbers", spark.range(i, i + 1))) == [
            (i,)
        ]
        assert store.read("numbers").count() == i + 1
    assert not store.unused("numbers")
    store.replace("numbers", spark.range(1))
    assert len(store.unused("numbers")) == 10


def test_rejects_writes_with_mismatched_keys_or_schema(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(ValueError, match="another kind"):
        store.upsert("numbers", spark.range(1), ["id"])
    with pytest.raises(ValueError, match="another kind"):
        store.append("numbers", spark.range(1).toDF("other"))
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]


def test_small_upserts_do_not_rewrite_base_files(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    base_df = store.upsert(
        "numbers",
        spark.range(50_000).selectExpr("id", f"false {TOMBSTONE_COLUMN}"),
        ["id"],
    )
    for row_id in range(5):
        store.upsert(
            "numbers",
            spark.sql(f"SELECT {row_id}L id, true {TOMBSTONE_COLUMN}"),
            ["id"],
        )
    result_df = store.read("numbers")
    assert set(base_df.inputFiles()) < set(result_df.inputFiles())
    assert result_df.columns == ["id"] and result_df.count() == 49_995
    assert collect_sorted_rows(store.read("numbers", among=spark.range(3, 7))) == [
        (5,),
        (6,),
    ]


def test_publish_syncs_catalog_table_and_rejects_managed_table(spark, store):
    for df in (spark.range(1), spark.range(3), spark.sql("SELECT 'x' AS other")):
        store.replace("shown", df)
        publish(store, "shown", "shown_by_name")
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM shown_by_name")
        ) == collect_sorted_rows(df)
    spark.range(1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="not an external table"):
        publish(store, "shown", "somebody_elses")


def test_upserts_replace_all_rows_per_key_for_any_reader(
    spark, store, out_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    for changes in (
        [(1, "a"), (1, "b"), (2, "c")],
        [(3, "d")],
        [(2, "e"), (2, "f")],
        [(1, "g")],
    ):
        store.upsert(
            "letters", spark.createDataFrame(changes, "key int, value string"), ["key"]
        )
    result_df = TableStore(spark, out_dir).read("letters")
    assert collect_sorted_rows(result_df) == [(1, "g"), (2, "e"), (2, "f"), (3, "d")]
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 2


def test_empty_partitioned_table_preserves_columns(spark, store, out_dir):
    store.commit(
        days=TableChange(
            spark.range(0).selectExpr("id", "id AS day"), partition_by=["day"]
        )
    )
    assert TableStore(spark, out_dir).read("days").columns == ["id", "day"]


def test_reads_table_from_first_matching_directory(spark, store, out_dir, sample_dir):
    store.replace(
        "jobs",
        make_input_df(spark, "jobs", [{"job_name": "a"}]).selectExpr("1 AS extra", "*"),
    )
    tables = Tables(spark, [out_dir, sample_dir])
    assert collect_sorted_rows(tables["jobs"], "job_name") == [("a",)]
    assert tables["jobs"].columns == Tables(spark, sample_dir)["jobs"].columns
    assert not tables["executions"].isEmpty()
    with pytest.raises(FileNotFoundError):
        Tables(spark, out_dir)["executions"]


def test_cutoff_prefers_argument_then_stored_value_then_default(spark, store, out_dir):
    tables = Tables(spark, out_dir)
    as_of = at("30 12:00")
    stored_cutoff = at("08 02:30")
    assert tables.cutoff(as_of) == at("29 22:00")
    store.replace(
        "refresh_cutoff",
        make_input_df(spark, "refresh_cutoff", [{"cutoff_utc": stored_cutoff}]),
    )
    assert tables.cutoff(as_of) == stored_cutoff
    assert tables.cutoff(as_of, at("30 01:00")) == at("30 01:00")
    store.replace("refresh_cutoff", make_input_df(spark, "refresh_cutoff", []))
    assert tables.cutoff(as_of) == at("29 22:00")


def test_staging_and_default_output_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())
    assert TableStore(spark).folder.path().startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
