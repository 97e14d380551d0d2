"""End-to-end tests for the pipeline, its model comparison step and the CLI."""

import pandas as pd
import pytest

from tallywatch import cli
from tallywatch.models.features import filter_valid_examples
from tallywatch.plans import reporting
from tests.builders import HEADER, csv_line, make_transaction
from tests.comparing import assert_matches_sql


def read_exported_csv(path, **options) -> pd.DataFrame:
    parts = [path] if path.suffix == ".csv" else sorted(path.glob("part-*"))
    return pd.concat(pd.read_csv(part, **options) for part in parts)


def make_folder_args(base_dir) -> list[str]:
    return [f"--{name}={base_dir / name}" for name in ("input", "warehouse", "exports")]


def test_cli_lists_jobs_and_runs_selected_job(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.find_jobs())
    cli.main(["job", "report_by_type", "--data", sample_dir, "--output", str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "report_by_type" / "result"))
    assert_matches_sql(result, reporting.REPORT_BY_TYPE_SQL, sample_dir)
    assert (
        len(read_exported_csv(tmp_path / "report_by_type" / "fraud_by_type"))
        == result.count()
    )


def test_cli_ingests_files_and_reexports_from_table(spark, tmp_path):
    rows = [
        make_transaction(amount=amount, isfraud=int(amount > 15))
        for amount in range(20)
    ]
    (tmp_path / "input").write_text("\n".join([HEADER, *map(csv_line, rows)]))
    model_args = ["--forest-trees=2", "--boosted-trees=1"]
    cli.main(
        ["run", *make_folder_args(tmp_path), "--namespace=from_files", *model_args]
    )
    reexport_dir = tmp_path / "again"
    cli.main(
        [
            "export",
            "--table=from_files.transactions_clean",
            f"--exports={reexport_dir}",
            *model_args,
        ]
    )

    assert len(list(reexport_dir.glob("[!.]*"))) == 7
    assert (
        len(list(reexport_dir.glob("*.csv"))) == 3
        and (reexport_dir / "fraud_by_day.csv").is_file()
    )
    assert len(read_exported_csv(reexport_dir / "transactions_scored")) == 20
    for export in reexport_dir.glob("[!.]*"):
        assert read_exported_csv(export).equals(
            read_exported_csv(tmp_path / "exports" / export.name)
        )
