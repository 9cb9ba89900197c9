"""End-to-end CLI tests, from CSV ingestion to query results."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.jobs import discover_jobs
from starloom.plans.schemas import SALES
from tests.compare import values
from tests.tables import write_extracts


def test_watch_ingests_each_file_once(warehouse, tmp_path):
    landing_dir = Path(write_extracts(tmp_path / "extracts"), SALES)
    assert main(["watch", warehouse.path, str(landing_dir)]) == 0
    (landing_dir / "later.csv").write_text("header\nSO9,P-1,7,0,0,0,5,1,5\n")
    assert main(["watch", warehouse.path, str(landing_dir)]) == 0
    assert sorted(values(warehouse.silver.read(SALES), "sls_ord_num")) == [
        "SO1",
        "SO2",
        "SO9",
    ]


def test_job_parameters_are_cast_to_declared_types(spark, odd_dir, tmp_path):
    output_args = ["--output", str(tmp_path / "best")]
    assert (
        main(
            [
                "run",
                "top_products_by_country",
                odd_dir,
                "--set",
                "count=2",
                *output_args,
            ]
        )
        == 0
    )
    assert set(values(spark.read.parquet(output_args[1]), "sales_rank")) == {1, 2}
    with pytest.raises(SystemExit, match="has no parameter colour"):
        main(["run", "dim_products", odd_dir, "--set", "colour=red"])


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = re.findall(
        r"^(\w+) +[A-Z].*\.$", capsys.readouterr().out, re.MULTILINE
    )
    assert listed_jobs == list(discover_jobs())
