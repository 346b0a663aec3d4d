import pytest

from ctrflow.plans import upkeep as U


def listing(spark, tmp_path, train_days, test_days, reports=()):
    # Invented directory-listing lines for the test; sizes, owners and times are made up.
    lines = [("/warehouse/model_sample/train", "Found 9 items")]
    for split, days in (("train", train_days), ("test", test_days)):
        root = f"/warehouse/model_sample/{split}"
        for d in days:
            folder = f"{root}/stat_date=2024-01-{d:02d}"
            lines.append((root, f"drwxr-xr-x   - etl supergroup 0 2024-01-{d:02d} 03:00 {folder}"))
            lines.append((folder, f"-rw-r--r--   3 etl supergroup 100 2024-01-{d:02d} 04:00 {folder}/part-00000.csv"))
            lines.append((folder, f"-rw-r--r--   3 etl supergroup 0 2024-01-{d:02d} 04:10 {folder}/_SUCCESS"))
        lines.append((root, f"drwxr-xr-x   - etl supergroup 0 2024-01-01 01:00 {root}/stat_date=__DEFAULT_PARTITION__"))
        lines.append((root, f"drwxr-xr-x   - etl supergroup 0 2024-01-01 01:00 {root}/.staging_1"))
    for d in reports:
        root = "/warehouse/ctr_reports.db/calibration_daily"
        lines.append((root, f"drwxr-xr-x   - etl supergroup 0 2024-01-{d:02d} 05:00 {root}/pt=2024-01-{d:02d}"))
    path = str(tmp_path / "data")
    spark.createDataFrame(lines, "root string, line string").write.mode("overwrite").parquet(f"{path}/fs_listing.parquet")
    return path


@pytest.mark.parametrize("train,test,expected", [
    ([6, 7, 8, 9, 10], [7, 8, 9, 10], {("train", 6), ("train", 7), ("test", 7)}),
    ([7, 8, 9], [7, 9], {("train", 7), ("test", 7)}),
    ([7, 10], [7, 9], set()),
])
def test_retention_guard(spark, tmp_path, train, test, expected):
    root = listing(spark, tmp_path, train, test)
    plan = U.retain_samples(spark, root, run_date="2024-01-10").collect()
    assert {(r.split, int(r.stat_date[-2:])) for r in plan} == expected


def test_report_expiry_and_gaps(spark, tmp_path):
    root = listing(spark, tmp_path, [9], [9], reports=[2, 3, 4])
    assert {r.pt for r in U.expire_report_partitions(spark, root, run_date="2024-01-10").collect()} == {"2024-01-03"}
    assert {r.pt for r in U.expire_report_partitions(spark, root, run_date="2024-01-10", catch_up=True).collect()} == \
           {"2024-01-02", "2024-01-03"}
    missing = {r.pt for r in U.missing_report_days(spark, root, run_date="2024-01-07").collect()}
    assert missing == {"2024-01-05", "2024-01-06", "2024-01-07"}


def test_inventory_and_audit(spark, tmp_path):
    root = listing(spark, tmp_path, [8, 9], [9])
    inv = U.partition_inventory(spark, root).collect()
    assert len(inv) == 3 and all(r.path.endswith("part-00000.csv") and r.bytes == 100 for r in inv)
    audit = {(r.split, r.stat_date): r for r in U.sample_partition_audit(spark, root).collect()}
    assert audit[("train", "2024-01-08")].paired is False and audit[("train", "2024-01-09")].paired is True
    assert audit[("test", "2024-01-09")].files == 1 and audit[("test", "2024-01-09")].has_success is True
