import pytest

from panelspark.llm.__main__ import main


def test_job_writes_new_table_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, capsys
):
    input_path = f"{small_dir}/documents.parquet"
    argv = ["score", input_path, f"{tmp_path}/scores", "--train", input_path]

    main(argv)
    with pytest.raises(SystemExit):
        main(argv)

    assert (
        spark.read.parquet(f"{tmp_path}/scores").count()
        == spark.read.parquet(input_path).count()
    )
    assert "is not empty" in capsys.readouterr().err
