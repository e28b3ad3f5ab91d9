import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import substring_index

from tests.support import rows
from wardlight.llm.token_files import count_tokens, list_token_files

SEPARATOR = 256


def collect_token_counts(files_df, **options):
    counts_df = count_tokens(files_df, SEPARATOR, **options)
    basename_df = counts_df.withColumn("path", substring_index("path", "/", -1))
    return rows(basename_df, "path", "doc_no", "start", "n_tokens", "terminated")


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), (">u4", 100_000)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, as_if_large, dtype, block_tokens
):
    # Adjacent token ids 0 and 1 contain the separator's byte pattern at an unaligned offset.
    rng = np.random.default_rng(1)
    token_dir = tmp_path / "a folder, 50% é"
    lengths_by_file = {
        "many": [0, 0, 4, 6, 7, 1500, *rng.integers(0, 20, 100).tolist()],
        "open": [6, 14],
        "single": [30],
    }
    token_dir.mkdir()
    (token_dir / "empty").touch()
    expected = []
    for filename, doc_lengths in lengths_by_file.items():
        ids = []
        for doc_no, n_tokens in enumerate(doc_lengths):
            terminated = filename == "many" or doc_no < len(doc_lengths) - 1
            expected.append((filename, doc_no, len(ids), n_tokens, terminated))
            ids += [*rng.integers(0, 2, n_tokens), *[SEPARATOR] * terminated]
        np.array(ids, dtype).tofile(token_dir / filename)

    files_df = list_token_files(spark, str(token_dir)).selectExpr(
        "*", "'extra' as block", "1 as start"
    )
    input_df = files_df.union(files_df).unionByName(
        spark.range(1).selectExpr("4L as n_bytes"), allowMissingColumns=True
    )
    assert (
        collect_token_counts(input_df, dtype=dtype, block_tokens=block_tokens)
        == expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert collect_token_counts(list_token_files(spark, str(tmp_path))) == []


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\1\0\1")
    with pytest.raises(PySparkException, match="whole number of 2-byte ids"):
        collect_token_counts(list_token_files(spark, str(tmp_path)))
