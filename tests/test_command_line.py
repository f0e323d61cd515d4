import pytest

from scoreloom.__main__ import discover_plans, main


def test_cli_runs_plan(spark, duck, tables_folder, tmp_path):
    main(["feature_holiday", tables_folder, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        duck.sql("SELECT id FROM loans").fetchall()
    )


def test_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__ in help_text
        for name, plan in discover_plans().items()
    )
