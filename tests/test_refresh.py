"""Test loading, building, resuming, quality gates and publishing, using the CLI where a command exists."""

import pyarrow.parquet as pq
import pytest

from tests.shops import line, make_valid_shop, write_shop
from tests.support import rows
from tillbook.cli import main
from tillbook.quality.checks import referential_integrity


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The headline figures" in capsys.readouterr().out


def test_query_command_accepts_parameters(run, tmp_path):
    input_dir = write_shop(tmp_path, **make_valid_shop())
    output_dir = tmp_path / "scores"
    assert (
        run(
            "query",
            "rfm_scores",
            input_dir,
            "--set",
            "as_of=2019-01-20",
            "--output",
            output_dir,
        )
        == 0
    )
    assert pq.read_table(
        output_dir, columns=["customer_id", "recency_days"]
    ).to_pydict() == {
        "customer_id": ["1"],
        "recency_days": [5],
    }


@pytest.mark.parametrize(
    "assignment, complaint",
    [("as_of=1", "it takes: strict"), ("strict=maybe", "neither true")],
)
def test_invalid_parameter_exits_with_error_message(capsys, assignment, complaint):
    with pytest.raises(SystemExit):
        main(["query", "stg_tax_amount", "nowhere", "--set", assignment])
    assert complaint in capsys.readouterr().err


def make_sales_records(**texts_by_file):
    records = [
        (f"{name}.csv", number, text)
        for name in texts_by_file
        for number, text in enumerate(texts_by_file[name], 1)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]
