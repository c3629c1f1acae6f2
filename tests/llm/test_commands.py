"""Tests for the training data CLI."""

from tests.helpers import collect_rows
from tillbeat.cli import main
from tillbeat.llm.__main__ import CORPUS_PROGRAM
from tillbeat.llm.corpus import read_corpus


def test_jobs_can_be_chained_from_pages_to_training_files(
    spark, data_root, tmp_path, capsys
):
    sample_path = data_root / "sf0.001"

    def run_command(command, input_dir, *options):
        dir_args = [
            "--data-dir",
            str(input_dir),
            "--output-dir",
            str(tmp_path / command),
        ]
        return main([command, *dir_args, *map(str, options)], CORPUS_PROGRAM)

    assert (
        run_command("write-warc", sample_path)
        == run_command("extract-text", sample_path)
        == 0
    )
    assert (
        run_command(
            "filter-quality", tmp_path / "extract-text", "--labels-dir", sample_path
        )
        == 0
    )
    assert run_command("deduplicate", tmp_path / "filter-quality") == 0
    assert (
        run_command(
            "decontaminate", tmp_path / "deduplicate", "--benchmark-dir", sample_path
        )
        == 0
    )
    cleaned_dir = tmp_path / "decontaminate"
    assert [
        run_command(command, cleaned_dir)
        for command in ("shard", "write-tokens", "pack")
    ] == [0, 0, 0]

    assert 25 < read_corpus(spark, str(cleaned_dir), "documents").count() < 50
    written_total_df = spark.read.parquet(
        str(tmp_path / "write-tokens" / "manifest")
    ).selectExpr("sum(tokens)")
    packed_total_df = spark.read.parquet(
        str(tmp_path / "pack" / "sequences.parquet")
    ).selectExpr("sum(n_tokens)")
    assert collect_rows(written_total_df) == collect_rows(packed_total_df)
    assert (
        run_command("write-tokens", cleaned_dir) == 1
        and "already has a manifest" in capsys.readouterr().err
    )


def test_lists_queries_and_validates_query_parameters(spark, data_root, capsys):
    assert main(["list"], CORPUS_PROGRAM) == 0 and len(
        capsys.readouterr().out.splitlines()
    ) == len(CORPUS_PROGRAM.queries)
    assert (
        main(
            [
                "query",
                "shuffled_shards",
                "--data-dir",
                str(data_root / "sf0.001"),
                "--shards",
                "0",
            ],
            CORPUS_PROGRAM,
        )
        == 1
    )
    assert "at least 1" in capsys.readouterr().err
