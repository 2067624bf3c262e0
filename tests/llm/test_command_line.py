from docktide.llm import queries
from docktide.llm.__main__ import main
from tests.support import collect_sorted


def test_writes_query_result_to_output_dir(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--data", sample_dir, "--output", str(tmp_path / "out")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == collect_sorted(
        queries.url_verdicts(spark, sample_dir)
    )
