import gc
import time
import weakref
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import assert_true, col

from lotmill import ForestSettings, Settings, Warehouse, cli, schemas
from lotmill.plans import cleaning_sql, full_run, reports, reports_sql
from lotmill.plans.stages import Run, Stage, run_stages
from lotmill.sources.files import Location
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    read_records,
    rows,
    run_sql,
)

EXPECTED_SCHEMAS = {
    "raw_car_listings": {"row_no": "bigint"} | schemas.RAW_LISTING,
    "cleaned_car_listings": schemas.LISTING
    | {"row_no": "bigint", "parsed_date": "date"},
    "ml_features": schemas.LISTING | schemas.LISTING_FEATURES,
    "monthly_forecasting_data": schemas.MONTHLY_SERIES,
    "brand_monthly_forecasting_data": schemas.BRAND_MONTHLY_SERIES,
}


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Run the full pipeline without interruption and return its warehouse and result row."""
    output_dir = str(tmp_path_factory.mktemp("run"))
    settings = Settings(forest=ForestSettings(trees=8, max_depth=6))
    (result,) = rows(full_run.run_all_stages(spark, odd_dir, output_dir, settings))
    return Warehouse(spark, output_dir), result


def test_result_summarizes_published_outputs(finished, odd_dir):
    warehouse, result = finished
    raw_count = len(read_records(odd_dir, "raw_listings"))
    cleaned_count = len(run_sql(odd_dir, cleaning_sql.CLEANED_LISTINGS))
    cleaned_rows = read_records(warehouse.root.path, "cleaned_car_listings")
    brand_months = {
        (row["brand"], row["listing_date"].replace(day=1)) for row in cleaned_rows
    }
    best_model = warehouse.read_report("model_metrics")["best_model"]
    summary = warehouse.read_report("run_summary")
    assert result == {
        "raw_rows": raw_count,
        "cleaned_rows": cleaned_count,
        "rows_removed": raw_count - cleaned_count,
        "checks_passed": 8,
        "checks_total": 8,
        "validation_status": "PASS",
        "total_features": 31,
        "new_features": 19,
        "monthly_records": len({month for _, month in brand_months}),
        "brand_monthly_records": len(brand_months),
        "test_samples": cleaned_count // 5,
        "best_model": best_model["model"],
        "best_r2": best_model["r2_score"],
        "best_mae": best_model["mae"],
        "duration_sec": summary["duration_sec"],
    }
    assert [stage["status"] for stage in summary["stages"].values()] == ["success"] * 6
    assert all(
        exists and Path(path).exists() for path, exists in summary["outputs"].items()
    )


def test_tables_match_declared_schemas(finished):
    warehouse, _ = finished
    for name, schema in EXPECTED_SCHEMAS.items():
        assert warehouse.read_table(name).dtypes == list(schema.items())


def test_reports_run_on_pipeline_output(spark, finished, odd_dir):
    assert_matches_sql(
        reports.top_brands(spark, finished[0].root.path),
        odd_dir,
        reports_sql.TOP_BRANDS_FROM_RAW,
    )


def test_rerun_after_failed_write_matches_uninterrupted_run(
    spark, finished, odd_dir, output_dir
):
    class FailingWarehouse(Warehouse):
        def replace_table(self, name, df):
            if name == "ml_features":
                df = df.where(
                    assert_true(col("listing_id") < 1000, "made-up stop").isNull()
                )
            return super().replace_table(name, df)

    context = Run(
        Location(spark, odd_dir) / "raw_listings.parquet",
        FailingWarehouse(spark, output_dir),
    )
    with pytest.raises(Exception, match="made-up stop"):
        run_stages(context, full_run.DATA_STAGES)
    assert not context.warehouse.table("ml_features").is_complete()

    audit = {
        row.pop("table_name"): row
        for row in rows(full_run.run_data_stages(spark, odd_dir, output_dir))
    }
    baseline_warehouse, result = finished
    for name in EXPECTED_SCHEMAS:
        expected = read_records(baseline_warehouse.root.path, name)
        assert_same_records(read_records(output_dir, name), expected)
        listing_count = result[
            "raw_rows" if name == "raw_car_listings" else "cleaned_rows"
        ]
        assert audit[name] == {
            "row_count": len(expected),
            "listings": listing_count,
            "repeated_keys": 0,
        }


class StubPipeline:
    """A pipeline of three stub stages that record their calls and can be made to fail."""

    def __init__(self, context):
        self.run = context
        self.calls = []
        self.failing = None

    def start(self, failing=None, **overrides):
        self.calls, self.failing = [], failing
        stages = [
            Stage(name, lambda context, name=name: self._work(name), reports=[name])
            for name in "abc"
        ]
        run_stages(replace(self.run, **overrides), stages)
        return self.calls

    def _work(self, name):
        self.calls.append(name)
        if name == self.failing:
            raise InterruptedError("made-up stop")
        self.run.warehouse.write_report(name, {})
        return {"rows": 1}


@pytest.fixture
def stopped(spark, tmp_path, warehouse):
    source = tmp_path / "delivery.csv"
    source.write_text("name\n")
    pipeline = StubPipeline(Run(Location(spark, str(source)), warehouse))
    with pytest.raises(InterruptedError):
        pipeline.start(failing="b")
    return pipeline


def test_run_records_failure_and_resumes_from_failed_stage(stopped, warehouse):
    summary = warehouse.read_report("run_summary")
    assert {name: stage["status"] for name, stage in summary["stages"].items()} == {
        "a": "success",
        "b": "failed",
    }
    assert (summary["status"], summary["stages"]["b"]["error"]) == (
        "failed",
        "made-up stop",
    )
    assert list(summary["outputs"].values()) == [True, False, False]
    assert stopped.start() == ["b", "c"]
    assert stopped.start() == ["a", "b", "c"]


def test_all_stages_rerun_when_input_changes(stopped):
    Path(stopped.run.source.path).write_text("name\nVelmora Tavik\n")
    assert stopped.start() == ["a", "b", "c"]


def test_all_stages_rerun_when_settings_change(stopped):
    assert stopped.start(settings=Settings(current_year=2030)) == ["a", "b", "c"]


def test_stage_reruns_when_its_output_is_missing(stopped, warehouse):
    Path(warehouse.report("a").path).unlink()
    assert stopped.start() == ["a", "b", "c"]


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_run_from_csv_continues_after_failed_check(
    command, small_dir, tmp_path, output_dir, capsys
):
    input_pdf = pd.DataFrame(read_records(small_dir, "raw_listings")).drop(
        columns=["row_no", "listing_date"]
    )
    input_pdf.assign(fuel="steam", year=2031).to_csv(tmp_path / "cars.csv", index=False)
    options = ["--output", output_dir, "--current-year", 2030, "--skip-training"]
    assert command("run", "--input", tmp_path / "cars.csv", *options) == 0
    stdout = capsys.readouterr().out
    assert "checks_passed=7, checks_total=8, validation_status=FAIL" in stdout
    assert "monthly_records=60" in stdout
    assert "MISSING" not in stdout


def test_cli_job_writes_result(command, spark, small_dir, output_dir):
    assert (
        command("job", "top_brands", "--data", small_dir, "--result", output_dir) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), small_dir, reports_sql.TOP_BRANDS
    )


def test_cli_sql_queries_pipeline_output_tables(
    command, spark, finished, odd_dir, output_dir
):
    query = reports_sql.TOP_BRANDS.replace("stored_listings", "ml_features")
    assert (
        command("sql", query, "--data", finished[0].root, "--result", output_dir) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), odd_dir, reports_sql.TOP_BRANDS_FROM_RAW
    )


def test_cli_reports_missing_input_and_unsupported_options(
    command, tmp_path, output_dir, capsys
):
    assert (
        command("run", "--input", tmp_path / "absent.csv", "--output", output_dir) == 1
    )
    assert "absent.csv" in capsys.readouterr().err
    assert command("job", "top_brands", "--data", tmp_path, "--every", "1 minute") == 1
    assert "does not take --every" in capsys.readouterr().err


def test_readme_lists_every_job(command, capsys):
    assert command("jobs") == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert "clean_listings" in names
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_python_and_jvm_garbage_is_collected_between_stages(spark, warehouse, tmp_path):
    python_refs, jvm_refs = [], []

    def create_garbage(context):
        cyclic_df = spark.range(1)
        cyclic_df.itself = cyclic_df
        strong_ref = spark._jvm.java.util.concurrent.atomic.AtomicReference()
        jvm_object = spark._jvm.java.lang.Object()
        strong_ref.set(jvm_object)
        python_refs.append(weakref.ref(cyclic_df))
        jvm_refs.append(spark._jvm.java.lang.ref.WeakReference(jvm_object))
        del jvm_object
        # Py4J notifies the JVM of released objects once per second.
        time.sleep(3)
        # Objects that have survived a GC, such as a long stage's broadcasts, are skipped by minor collections.
        gc.collect()
        spark._jvm.java.lang.System.gc()
        strong_ref.set(None)
        return {}

    def check_references(context):
        return {
            "in_python": python_refs[0]() is not None,
            "in_jvm": jvm_refs[0].get() is not None,
        }

    no_input_context = Run(Location(spark, str(tmp_path / "none")), warehouse)
    summary = run_stages(
        no_input_context,
        [Stage("litter", create_garbage), Stage("look", check_references)],
    )
    assert summary["stages"]["look"]["counts"] == {"in_python": False, "in_jvm": False}
