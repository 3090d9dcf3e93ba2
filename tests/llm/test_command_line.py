import pytest

from logvigil.llm.__main__ import main


def test_writes_query_result_and_rejects_existing_output(
    spark, tiny_data, setting, output
):
    setting("spark.sql.session.timeZone", "UTC")
    main(["token_counts", tiny_data, output])
    docs = spark.read.parquet(f"{tiny_data}/documents.parquet")
    assert spark.read.parquet(output).count() == docs.count()
    with pytest.raises(FileExistsError):
        main(["token_counts", tiny_data, output])
