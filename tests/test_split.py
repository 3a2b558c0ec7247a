"""Tests for the stratified train/test split."""

import pytest
from pyspark.sql.functions import col, desc

from lendscope.operators.split import allocate_test_counts, stratified_split
from lendscope.plans.datasets import split_dataset
from lendscope.schema import TABLE_TYPES, EmptyDatasetError, MissingColumnsError
from tests.support import add_rows, make_application, report, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return spark.range(3001).selectExpr(
        "id", "CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' END AS class"
    )


@pytest.mark.parametrize(
    ("sizes", "test_size", "expected"),
    [
        ({0: 10067, 1: 4933}, 0.2, {0: 2013, 1: 987}),
        ({0: 2, 1: 2}, 0.2, {0: 0, 1: 1}),
        ({0: 100}, 0.07, {0: 7}),
        ({0: 3 * 10**12, 1: 10**12 + 1}, 0.2, {0: 6 * 10**11 + 1, 1: 2 * 10**11}),
    ],
)
def test_allocates_test_counts_per_class(sizes, test_size, expected):
    assert allocate_test_counts(sizes, test_size) == expected


def test_train_and_test_sizes_are_exact(rows, any_size):
    split = stratified_split(rows, "class", ["id"])
    counts = collect_sorted_rows(split.rows.groupBy("class", "split").count())
    assert counts == [
        ("a", "test", 421),
        ("a", "train", 1680),
        ("b", "test", 120),
        ("b", "train", 480),
    ]
    assert (split.n_train, split.n_test, split.n_unlabelled) == (2160, 541, 300)


def test_many_classes_get_exact_test_counts_from_lowest_hashes(spark):
    label = "nullif(id % IF(id < 4000, 401, 37), 400) AS label"
    df = spark.range(6001).selectExpr("id", label, "xxhash64(42L, id) AS cut")
    ids_by_class = df.dropna().toPandas().sort_values("cut").groupby("label").id
    test_counts = allocate_test_counts(ids_by_class.size().to_dict(), 0.2)
    split = stratified_split(df, "label", ["id"])
    assert collect_sorted_rows(split.test, "id") == sorted(
        (row_id,)
        for label, ids in ids_by_class
        for row_id in ids.iloc[: test_counts[label]]
    )
    assert (len(test_counts), split.n_train, split.n_test, split.n_unlabelled) == (
        400,
        4793,
        1199,
        9,
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(rows):
    test_rows = collect_sorted_rows(stratified_split(rows, "class", ["id"]).test)
    assert (
        collect_sorted_rows(
            stratified_split(
                rows.orderBy(desc("id")).repartition(7), "class", ["id"]
            ).test
        )
        == test_rows
    )
    reseeded_rows = collect_sorted_rows(
        stratified_split(rows, "class", ["id"], seed=43).test
    )
    assert len(set(test_rows) & set(reseeded_rows)) == pytest.approx(
        0.2 * len(test_rows), abs=40
    )
    assert sum(row[0] for row in test_rows) / len(test_rows) == pytest.approx(
        1500, abs=150
    )


@pytest.mark.parametrize(
    ("selection", "error", "message"),
    [
        (["id", "0 AS other"], MissingColumnsError, "class"),
        (["id", "double('nan') AS class"], EmptyDatasetError, "no record"),
        (["id", "least(id, 1) AS class"], ValueError, "one row"),
        (["id", "id AS class"], ValueError, "one row"),
        (["1 AS id", "class"], ValueError, "tell all rows apart"),
    ],
)
def test_rejects_invalid_input(rows, selection, error, message):
    with pytest.raises(error, match=message):
        stratified_split(rows.selectExpr(*selection), "class", ["id"])


def test_split_dataset_writes_both_splits_and_overwrites_on_rerun(
    spark, tmp_path, settings
):
    statuses = [0] * 4 + [1] * 7 + [None, 2]
    data_dir = add_rows(
        tmp_path,
        loan_applications=[
            make_application(i, loan_status=status) for i, status in enumerate(statuses)
        ],
    )
    split_dataset(spark, data_dir, settings)
    assignments_df = split_dataset(spark, data_dir, settings)
    for split_name in ("train", "test"):
        saved_df = spark.read.csv(
            f"{settings.output_dir}/processed/{split_name}",
            header=True,
            inferSchema=True,
        )
        assert saved_df.columns == list(TABLE_TYPES["loan_applications"])
        assert collect_sorted_rows(saved_df, "application_id") == collect_sorted_rows(
            assignments_df.where(col("split") == split_name), "application_id"
        )
    assert report(settings, "split_dataset") == {"train": 8, "test": 3, "unlabelled": 2}
