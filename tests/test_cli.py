import shutil

import pytest

from panelspark.cli import main
from tests.support import write_report_files


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory with CSV reports in ``data/reports``."""
    (tmp_path / "data/reports").mkdir(parents=True)
    write_report_files(small_dir, tmp_path / "data/reports")
    for name in ("countries", "continents"):
        shutil.copyfile(
            f"{small_dir}/{name}.parquet", tmp_path / f"data/{name}.parquet"
        )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_score_exits_with_error_when_model_is_missing(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "score",
                "--model",
                f"{tmp_path}/absent",
                "--topic",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )

    assert "No model at" in capsys.readouterr().err
